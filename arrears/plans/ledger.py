"""Ledger report jobs over ``collection_transactions``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arrears.functions import sqltext as q
from arrears.operators import ledger as ops
from arrears.plans.params import RANGE_END, RANGE_START, REPORT_YEAR, TOP_LIMIT
from arrears.sources import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def monthly_comparison(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR,
                       branch_id: int | None = None) -> DataFrame:
    """Monthly collections per branch for a year against monthly targets."""
    return ops.monthly_comparison(_t(spark, data_dir, "collection_transactions"),
                                  _t(spark, data_dir, "branches"),
                                  _t(spark, data_dir, "collection_targets"), year, branch_id)


def monthly_comparison_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly collections against target for every year from 2020 in one job."""
    return ops.monthly_comparison_history(_t(spark, data_dir, "collection_transactions"),
                                          _t(spark, data_dir, "branches"),
                                          _t(spark, data_dir, "collection_targets"))


def quarterly_comparison(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR,
                         branch_id: int | None = None) -> DataFrame:
    """Quarterly collections per branch with first and last transaction times."""
    return ops.quarterly_comparison(_t(spark, data_dir, "collection_transactions"),
                                    _t(spark, data_dir, "branches"), year, branch_id)


def branch_comparison(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                      end: dt.datetime = RANGE_END, region: str | None = None) -> DataFrame:
    """Active branches ranked by collections in a range, idle ones last."""
    return ops.branch_comparison(_t(spark, data_dir, "collection_transactions"),
                                 _t(spark, data_dir, "branches"), start, end, region)


def branch_comparison_region(spark: SparkSession, data_dir: str,
                             start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END,
                             region: str = "Central") -> DataFrame:
    """Branch ranking within one region, ranks taken among its branches."""
    return ops.branch_comparison(_t(spark, data_dir, "collection_transactions"),
                                 _t(spark, data_dir, "branches"), start, end, region).select(
        "branch_id", "transaction_count", "total_collected", "collection_rank", "active_days",
        "daily_average")


def branch_comparison_compat(spark: SparkSession, data_dir: str,
                             start: dt.datetime = RANGE_START,
                             end: dt.datetime = RANGE_END) -> DataFrame:
    """Branch ranking as the legacy reports rank it: idle branches first."""
    return ops.branch_comparison(_t(spark, data_dir, "collection_transactions"),
                                 _t(spark, data_dir, "branches"), start, end,
                                 legacy_figures=True).select(
        "branch_id", "total_collected", "collection_rank")


def performance_trends(spark: SparkSession, data_dir: str, period: str = "weekly",
                       start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END,
                       branch_id: int | None = None) -> DataFrame:
    """Core measures per period over a range, without gap filling."""
    return ops.performance_trends(_t(spark, data_dir, "collection_transactions"), period,
                                  start, end, branch_id)


def top_branches(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                 end: dt.datetime = RANGE_END, limit: int = TOP_LIMIT) -> DataFrame:
    """The top branches by collected amount in a range."""
    return ops.top_branches(_t(spark, data_dir, "collection_transactions"),
                            _t(spark, data_dir, "branches"), start, end, limit)


def top_collectors(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                   end: dt.datetime = RANGE_END, limit: int = TOP_LIMIT) -> DataFrame:
    """The top collecting users by collected amount in a range."""
    return ops.top_collectors(_t(spark, data_dir, "collection_transactions"),
                              _t(spark, data_dir, "users"), start, end, limit)


def top_collectors_by_month(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR,
                            limit: int = TOP_LIMIT) -> DataFrame:
    """The top collecting users in each month of a year."""
    return ops.top_collectors_by_month(_t(spark, data_dir, "collection_transactions"),
                                       _t(spark, data_dir, "users"), year, limit)


def ledger_summary(spark: SparkSession, data_dir: str, start: dt.datetime | None = RANGE_START,
                   end: dt.datetime | None = RANGE_END,
                   branch_id: int | None = None) -> DataFrame:
    """One-row ledger summary for a range."""
    return ops.ledger_summary(_t(spark, data_dir, "collection_transactions"), start, end,
                              branch_id)


def period_growth(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                  end: dt.datetime = RANGE_END, branch_id: int | None = None) -> DataFrame:
    """Growth against the preceding window of equal length."""
    return ops.period_growth(_t(spark, data_dir, "collection_transactions"), start, end,
                             branch_id)


def branch_period_growth(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_START,
                         end: dt.datetime = RANGE_END) -> DataFrame:
    """Period-over-period growth for every branch at once."""
    return ops.branch_period_growth(_t(spark, data_dir, "collection_transactions"),
                                    _t(spark, data_dir, "branches"), start, end)


def branch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core measures for every branch over the whole ledger."""
    return ops.branch_stats(_t(spark, data_dir, "collection_transactions"),
                            _t(spark, data_dir, "branches"))


def branch_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All branches with their manager's name."""
    return ops.branch_directory(_t(spark, data_dir, "branches"), _t(spark, data_dir, "users"))


# Reference SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return with their default parameters.

_COMPLETED_IN_RANGE = ("status = 'completed' AND transaction_date BETWEEN "
                       "TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59.999999'")
_CORE = f"""count(*) AS transaction_count,
           CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected,
           {q.money_mean('amount')} AS avg_transaction,
           count(DISTINCT customer_id) AS unique_customers"""

MONTHLY_COMPARISON_SQL = f"""
WITH f AS (
    SELECT branch_id, CAST(month(transaction_date) AS INTEGER) AS month, {_CORE}
    FROM collection_transactions
    WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2024-01-01'
      AND transaction_date < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2),
t AS (
    SELECT DISTINCT branch_id, target_month, COALESCE(target_amount, 0) AS target_amount
    FROM collection_targets WHERE target_year = 2024)
SELECT f.month, f.branch_id, b.branch_name, b.branch_code, f.transaction_count,
       f.total_collected, f.avg_transaction, f.unique_customers,
       CAST(COALESCE(t.target_amount, 0) AS DECIMAL(18,2)) AS target_amount,
       CASE WHEN COALESCE(t.target_amount, 0) > 0
            THEN {q.money_percent('f.total_collected', 't.target_amount')}
            ELSE CAST(0 AS DECIMAL(20,2)) END AS achievement_percentage
FROM f JOIN branches b ON b.id = f.branch_id
LEFT JOIN t ON t.branch_id = f.branch_id AND t.target_month = f.month
"""

QUARTERLY_COMPARISON_SQL = f"""
WITH f AS (
    SELECT branch_id, CAST(quarter(transaction_date) AS INTEGER) AS quarter, {_CORE},
           min(transaction_date) AS quarter_start, max(transaction_date) AS quarter_end
    FROM collection_transactions
    WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2024-01-01'
      AND transaction_date < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2)
SELECT f.quarter, f.branch_id, b.branch_name, b.branch_code, f.transaction_count,
       f.total_collected, f.avg_transaction, f.unique_customers, f.quarter_start, f.quarter_end
FROM f JOIN branches b ON b.id = f.branch_id
"""

BRANCH_COMPARISON_SQL = f"""
WITH f AS (
    SELECT branch_id, {_CORE}, count(DISTINCT CAST(transaction_date AS DATE)) AS active_days
    FROM collection_transactions WHERE {_COMPLETED_IN_RANGE} GROUP BY 1)
SELECT b.id AS branch_id, b.branch_name, b.branch_code, b.region, b.city,
       COALESCE(f.transaction_count, 0) AS transaction_count, f.total_collected,
       f.avg_transaction, COALESCE(f.unique_customers, 0) AS unique_customers,
       COALESCE(f.active_days, 0) AS active_days,
       CAST(rank() OVER (ORDER BY f.total_collected DESC NULLS LAST) AS INTEGER)
           AS collection_rank,
       {q.exact_ratio(q.cents('f.total_collected'), 'f.active_days * 100', 2, 28)} AS daily_average
FROM branches b LEFT JOIN f ON f.branch_id = b.id
WHERE b.is_active
"""

PERFORMANCE_TRENDS_SQL = f"""
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS period_date, {_CORE}
FROM collection_transactions WHERE {_COMPLETED_IN_RANGE}
GROUP BY 1
"""

TOP_BRANCHES_SQL = f"""
WITH f AS (
    SELECT branch_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected,
           count(*) AS transaction_count
    FROM collection_transactions WHERE {_COMPLETED_IN_RANGE} GROUP BY 1),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY f.total_collected DESC NULLS LAST, f.branch_id)
                AS INTEGER) AS position,
           f.branch_id, b.branch_name, b.branch_code, f.total_collected, f.transaction_count
    FROM f JOIN branches b ON b.id = f.branch_id)
SELECT * FROM r WHERE position <= 10
"""

TOP_COLLECTORS_SQL = f"""
WITH f AS (
    SELECT collector_id AS user_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected,
           count(*) AS transaction_count, {q.money_mean('amount')} AS avg_transaction
    FROM collection_transactions WHERE {_COMPLETED_IN_RANGE} AND collector_id IS NOT NULL
    GROUP BY 1),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY f.total_collected DESC NULLS LAST, f.user_id)
                AS INTEGER) AS position,
           f.user_id, u.first_name || ' ' || u.last_name AS collector_name, u.email,
           f.total_collected, f.transaction_count, f.avg_transaction
    FROM f JOIN users u ON u.id = f.user_id)
SELECT * FROM r WHERE position <= 10
"""

LEDGER_SUMMARY_SQL = f"""
SELECT count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected,
       {q.money_mean('amount')} AS avg_transaction,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT branch_id) AS active_branches,
       count(DISTINCT collector_id) AS active_collectors
FROM collection_transactions WHERE {_COMPLETED_IN_RANGE}
"""

_GROWTH = """
    count(*) FILTER (WHERE transaction_date BETWEEN TIMESTAMP '2024-04-01 00:00:00'
                     AND TIMESTAMP '2024-06-30 23:59:59.999999') AS cur_n,
    count(*) FILTER (WHERE transaction_date BETWEEN TIMESTAMP '2024-01-01 00:00:00.000001'
                     AND TIMESTAMP '2024-03-31 23:59:59.999') AS prev_n,
    COALESCE(sum(amount) FILTER (WHERE transaction_date BETWEEN TIMESTAMP '2024-04-01 00:00:00'
                     AND TIMESTAMP '2024-06-30 23:59:59.999999'), 0) AS cur_v,
    COALESCE(sum(amount) FILTER (WHERE transaction_date BETWEEN
                     TIMESTAMP '2024-01-01 00:00:00.000001'
                     AND TIMESTAMP '2024-03-31 23:59:59.999'), 0) AS prev_v"""

_GROWTH_COLUMNS = f"""
    CAST(COALESCE(cur_n, 0) AS BIGINT) AS current_transactions,
    CAST(COALESCE(prev_n, 0) AS BIGINT) AS previous_transactions,
    CAST(COALESCE(cur_v, 0) AS DECIMAL(28,2)) AS current_collected,
    CAST(COALESCE(prev_v, 0) AS DECIMAL(28,2)) AS previous_collected,
    CASE WHEN COALESCE(prev_n, 0) > 0
         THEN {q.count_percent('cur_n - prev_n', 'prev_n')}
         ELSE CAST(100 AS DECIMAL(20,2)) END AS transaction_growth,
    CASE WHEN COALESCE(prev_v, 0) > 0
         THEN {q.money_percent('cur_v - prev_v', 'prev_v')}
         ELSE CAST(100 AS DECIMAL(20,2)) END AS collection_growth"""

PERIOD_GROWTH_SQL = f"""
WITH w AS (SELECT {_GROWTH} FROM collection_transactions WHERE status = 'completed')
SELECT {_GROWTH_COLUMNS} FROM w
"""

BRANCH_PERIOD_GROWTH_SQL = f"""
WITH w AS (SELECT branch_id, {_GROWTH} FROM collection_transactions
           WHERE status = 'completed' GROUP BY branch_id)
SELECT b.id AS branch_id, {_GROWTH_COLUMNS}
FROM branches b LEFT JOIN w ON w.branch_id = b.id
"""

BRANCH_STATS_SQL = f"""
WITH f AS (SELECT branch_id, {_CORE} FROM collection_transactions
           WHERE status = 'completed' GROUP BY 1)
SELECT b.id AS branch_id, COALESCE(f.transaction_count, 0) AS transaction_count,
       f.total_collected, f.avg_transaction, COALESCE(f.unique_customers, 0) AS unique_customers
FROM branches b LEFT JOIN f ON f.branch_id = b.id
"""

BRANCH_DIRECTORY_SQL = """
SELECT b.id, b.branch_code, b.branch_name, b.region, b.city, b.manager_id, b.is_active,
       u.first_name || ' ' || u.last_name AS manager_name
FROM branches b LEFT JOIN users u ON u.id = b.manager_id
"""

MONTHLY_COMPARISON_HISTORY_SQL = f"""
WITH f AS (
    SELECT branch_id, CAST(year(transaction_date) AS INTEGER) AS year,
           CAST(month(transaction_date) AS INTEGER) AS month, {_CORE}
    FROM collection_transactions
    WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2020-01-01'
    GROUP BY 1, 2, 3),
t AS (
    SELECT DISTINCT branch_id, target_year, target_month,
           COALESCE(target_amount, 0) AS target_amount
    FROM collection_targets)
SELECT f.year, f.month, f.branch_id, f.transaction_count, f.total_collected,
       f.avg_transaction, f.unique_customers,
       CAST(COALESCE(t.target_amount, 0) AS DECIMAL(18,2)) AS target_amount,
       CASE WHEN COALESCE(t.target_amount, 0) > 0
            THEN {q.money_percent('f.total_collected', 't.target_amount')}
            ELSE CAST(0 AS DECIMAL(20,2)) END AS achievement_percentage
FROM f JOIN branches b ON b.id = f.branch_id
LEFT JOIN t ON t.branch_id = f.branch_id AND t.target_year = f.year
           AND t.target_month = f.month
"""

REFERENCE_SQL = {
    "monthly_comparison": MONTHLY_COMPARISON_SQL,
    "monthly_comparison_history": MONTHLY_COMPARISON_HISTORY_SQL,
    "quarterly_comparison": QUARTERLY_COMPARISON_SQL,
    "branch_comparison": BRANCH_COMPARISON_SQL,
    "performance_trends": PERFORMANCE_TRENDS_SQL,
    "top_branches": TOP_BRANCHES_SQL,
    "top_collectors": TOP_COLLECTORS_SQL,
    "ledger_summary": LEDGER_SUMMARY_SQL,
    "period_growth": PERIOD_GROWTH_SQL,
    "branch_period_growth": BRANCH_PERIOD_GROWTH_SQL,
    "branch_stats": BRANCH_STATS_SQL,
    "branch_directory": BRANCH_DIRECTORY_SQL,
}

TOP_COLLECTORS_BY_MONTH_SQL = """
WITH f AS (
    SELECT CAST(month(transaction_date) AS INTEGER) AS month, collector_id AS user_id,
           CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected, count(*) AS transaction_count
    FROM collection_transactions
    WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2024-01-01'
      AND transaction_date < TIMESTAMP '2025-01-01' AND collector_id IS NOT NULL
    GROUP BY 1, 2),
r AS (
    SELECT f.month, CAST(row_number() OVER (PARTITION BY f.month
                ORDER BY f.total_collected DESC NULLS LAST, f.user_id) AS INTEGER) AS position,
           f.user_id, u.first_name || ' ' || u.last_name AS collector_name,
           f.total_collected, f.transaction_count
    FROM f JOIN users u ON u.id = f.user_id)
SELECT * FROM r WHERE position <= 10
"""

BRANCH_COMPARISON_REGION_SQL = f"""
WITH f AS (
    SELECT branch_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
           count(DISTINCT CAST(transaction_date AS DATE)) AS days
    FROM collection_transactions WHERE {_COMPLETED_IN_RANGE} GROUP BY 1)
SELECT b.id AS branch_id, COALESCE(f.n, 0) AS transaction_count, f.total AS total_collected,
       CAST(rank() OVER (ORDER BY f.total DESC NULLS LAST) AS INTEGER) AS collection_rank,
       COALESCE(f.days, 0) AS active_days,
       {q.exact_ratio(q.cents('f.total'), 'f.days * 100', 2, 28)} AS daily_average
FROM branches b LEFT JOIN f ON f.branch_id = b.id
WHERE b.is_active AND b.region = 'Central'
"""

BRANCH_COMPARISON_COMPAT_SQL = f"""
WITH f AS (SELECT branch_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total
           FROM collection_transactions WHERE {_COMPLETED_IN_RANGE} GROUP BY 1)
SELECT b.id AS branch_id, f.total AS total_collected,
       CAST(rank() OVER (ORDER BY f.total DESC NULLS FIRST) AS INTEGER) AS collection_rank
FROM branches b LEFT JOIN f ON f.branch_id = b.id WHERE b.is_active
"""

REFERENCE_SQL.update({
    "top_collectors_by_month": TOP_COLLECTORS_BY_MONTH_SQL,
    "branch_comparison_region": BRANCH_COMPARISON_REGION_SQL,
    "branch_comparison_compat": BRANCH_COMPARISON_COMPAT_SQL,
})


def branch_target_attainment(spark: SparkSession, data_dir: str,
                             year: int = REPORT_YEAR) -> DataFrame:
    """Year-to-date collections against year-to-date targets per branch and month."""
    return ops.branch_target_attainment(_t(spark, data_dir, "collection_transactions"),
                                        _t(spark, data_dir, "branches"),
                                        _t(spark, data_dir, "collection_targets"), year)


BRANCH_TARGET_ATTAINMENT_SQL = f"""
WITH g AS (SELECT b.id AS branch_id, m.month FROM branches b,
           (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m),
c AS (SELECT branch_id, CAST(month(transaction_date) AS INTEGER) AS month, sum(amount) AS v
      FROM collection_transactions
      WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2024-01-01'
        AND transaction_date < TIMESTAMP '2025-01-01' GROUP BY 1, 2),
t AS (SELECT branch_id, target_month AS month, max(target_amount) AS v
      FROM collection_targets WHERE target_year = 2024 GROUP BY 1, 2),
r AS (SELECT g.branch_id, g.month, CAST(COALESCE(c.v, 0) AS DECIMAL(28,2)) AS collected,
             CAST(COALESCE(t.v, 0) AS DECIMAL(28,2)) AS target
      FROM g LEFT JOIN c ON c.branch_id = g.branch_id AND c.month = g.month
      LEFT JOIN t ON t.branch_id = g.branch_id AND t.month = g.month),
y AS (SELECT *, CAST(sum(collected) OVER (PARTITION BY branch_id ORDER BY month)
                     AS DECIMAL(28,2)) AS ytd_collected,
             CAST(sum(target) OVER (PARTITION BY branch_id ORDER BY month)
                  AS DECIMAL(28,2)) AS ytd_target
      FROM r)
SELECT branch_id, month, collected, target, ytd_collected, ytd_target,
       {q.money_percent('ytd_collected', 'ytd_target')} AS attainment
FROM y
"""

REFERENCE_SQL["branch_target_attainment"] = BRANCH_TARGET_ATTAINMENT_SQL
