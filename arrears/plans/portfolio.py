"""Portfolio, delinquency and collector report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arrears.functions import sqltext as q
from arrears.operators import portfolio as ops
from arrears.plans.params import MONTH_START, REPORT_DATE
from arrears.sources import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def delinquency_summary(spark: SparkSession, data_dir: str, branch: str | None = None) -> DataFrame:
    """Delinquent portfolio summary, each balance counted once."""
    return ops.delinquency_summary(_t(spark, data_dir, "finance_accounts"),
                                   _t(spark, data_dir, "collection_cases"), branch)


def delinquency_summary_compat(spark: SparkSession, data_dir: str,
                               branch: str | None = None) -> DataFrame:
    """Delinquency summary with the legacy per-case weighting."""
    return ops.delinquency_summary(_t(spark, data_dir, "finance_accounts"),
                                   _t(spark, data_dir, "collection_cases"), branch,
                                   legacy_figures=True)


def delinquency_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delinquency summary for every branch code."""
    return ops.delinquency_by_branch(_t(spark, data_dir, "finance_accounts"),
                                     _t(spark, data_dir, "collection_cases"))


def recent_collections(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                       branch: str | None = None) -> DataFrame:
    """Collections and paying accounts over the last 30 days."""
    return ops.recent_collections(_t(spark, data_dir, "payment_transactions"),
                                  _t(spark, data_dir, "finance_accounts"), as_of, branch)


def promise_kept_rate(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                      branch: str | None = None) -> DataFrame:
    """Share of promises kept among those due from 30 days ago on."""
    return ops.promise_kept_rate(_t(spark, data_dir, "promise_to_pay"),
                                 _t(spark, data_dir, "finance_accounts"), as_of, branch)


def portfolio_summary(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                      branch: str | None = None) -> DataFrame:
    """Portfolio dashboard row: outstanding, collections, rates, promises."""
    return ops.portfolio_kpis(_t(spark, data_dir, "finance_accounts"),
                              _t(spark, data_dir, "collection_cases"),
                              _t(spark, data_dir, "payment_transactions"),
                              _t(spark, data_dir, "promise_to_pay"), as_of, branch)


def portfolio_kpis_by_branch(spark: SparkSession, data_dir: str,
                             as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The portfolio KPI row for every known branch code."""
    return ops.portfolio_kpis_by_branch(_t(spark, data_dir, "branches"),
                                        _t(spark, data_dir, "finance_accounts"),
                                        _t(spark, data_dir, "payment_transactions"),
                                        _t(spark, data_dir, "promise_to_pay"), as_of)


def collection_trends(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                      period: str = "daily", branch: str | None = None) -> DataFrame:
    """Gap-filled series of collections, paying accounts and promises."""
    return ops.collection_trends(_t(spark, data_dir, "payment_transactions"),
                                 _t(spark, data_dir, "promise_to_pay"),
                                 _t(spark, data_dir, "finance_accounts"), as_of, period, branch)


def collection_trends_weekly(spark: SparkSession, data_dir: str,
                             as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Weekly series over the last 12 weeks."""
    return collection_trends(spark, data_dir, as_of, "weekly")


def collection_trends_monthly(spark: SparkSession, data_dir: str,
                              as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Monthly series over the last 12 months."""
    return collection_trends(spark, data_dir, as_of, "monthly")


def collection_trends_by_branch(spark: SparkSession, data_dir: str,
                                as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The daily 31-day series for every known branch code."""
    return ops.collection_trends_by_branch(_t(spark, data_dir, "branches"),
                                           _t(spark, data_dir, "finance_accounts"),
                                           _t(spark, data_dir, "payment_transactions"),
                                           _t(spark, data_dir, "promise_to_pay"), as_of)


def aging_buckets(spark: SparkSession, data_dir: str, branch: str | None = None) -> DataFrame:
    """Delinquent accounts by DPD bucket."""
    return ops.aging_buckets(_t(spark, data_dir, "finance_accounts"), branch)


def aging_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aging buckets for every branch code."""
    return ops.aging_by_branch(_t(spark, data_dir, "finance_accounts"))


def collector_scorecard(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                        lookback_days: int = 30, branch: str | None = None) -> DataFrame:
    """Per active collector: cases, collections, target and promises."""
    return ops.collector_scorecard(_t(spark, data_dir, "users"),
                                   _t(spark, data_dir, "collection_cases"),
                                   _t(spark, data_dir, "payment_transactions"),
                                   _t(spark, data_dir, "promise_to_pay"), as_of, lookback_days,
                                   branch, _t(spark, data_dir, "finance_accounts"))


def collector_scorecard_branch(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                               branch: str = "BR003") -> DataFrame:
    """Scorecard of collectors holding a case at one branch."""
    return collector_scorecard(spark, data_dir, as_of, 30, branch).select(
        "collector_id", "cases", "assigned_amount", "collected", "ptp_obtained", "ptp_kept",
        "ptp_rate")


def product_npf(spark: SparkSession, data_dir: str, branch: str | None = None) -> DataFrame:
    """Non-performing amount and ratio per product type."""
    return ops.product_npf(_t(spark, data_dir, "finance_accounts"), branch)


def product_npf_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-performing amount and ratio per branch code and product type."""
    return ops.product_npf_by_branch(_t(spark, data_dir, "finance_accounts"))


def daily_collections(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DATE,
                      branch: str | None = None, collector: int | None = None) -> DataFrame:
    """One day's collections with activities and visits on paying accounts."""
    return ops.daily_collections(_t(spark, data_dir, "payment_transactions"),
                                 _t(spark, data_dir, "finance_accounts"),
                                 _t(spark, data_dir, "collection_activities"), day, branch,
                                 collector)


def daily_collections_compat(spark: SparkSession, data_dir: str,
                             day: dt.date = REPORT_DATE) -> DataFrame:
    """One day's collections weighted as the legacy reports count them."""
    return ops.daily_collections(_t(spark, data_dir, "payment_transactions"),
                                 _t(spark, data_dir, "finance_accounts"),
                                 _t(spark, data_dir, "collection_activities"), day,
                                 legacy_figures=True)


def daily_collections_range(spark: SparkSession, data_dir: str, start: dt.date = MONTH_START,
                            end: dt.date = REPORT_DATE) -> DataFrame:
    """The daily collections row for every day of a range."""
    return ops.daily_collections_range(_t(spark, data_dir, "payment_transactions"),
                                       _t(spark, data_dir, "finance_accounts"),
                                       _t(spark, data_dir, "collection_activities"), start, end)


# Reference SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return with their default parameters.

_PAYMENTS = "(SELECT DISTINCT * FROM payment_transactions)"
_DELINQUENT = "(SELECT * FROM finance_accounts WHERE account_status = 'Delinquent')"

DELINQUENCY_SUMMARY_SQL = f"""
WITH c AS (SELECT account_id, count(*) AS n FROM collection_cases
           WHERE case_status IN ('Active', 'new', 'in_progress') GROUP BY 1)
SELECT count(*) AS total_accounts,
       CAST(sum(a.outstanding_amount) AS DECIMAL(28,2)) AS total_outstanding,
       CAST(COALESCE(sum(c.n), 0) AS BIGINT) AS active_cases,
       avg(a.dpd) AS avg_dpd,
       CAST(sum(CASE WHEN a.dpd > 90 THEN a.outstanding_amount ELSE 0 END) AS DECIMAL(28,2))
           AS npl_amount,
       {q.money_percent('sum(CASE WHEN a.dpd > 90 THEN a.outstanding_amount ELSE 0 END)',
                        'sum(a.outstanding_amount)')} AS npl_ratio
FROM {_DELINQUENT} a LEFT JOIN c ON c.account_id = a.account_id
"""

DELINQUENCY_SUMMARY_COMPAT_SQL = f"""
SELECT count(DISTINCT a.account_id) AS total_accounts,
       CAST(sum(a.outstanding_amount) AS DECIMAL(28,2)) AS total_outstanding,
       CAST(sum(CASE WHEN c.case_status = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS active_cases,
       avg(a.dpd) AS avg_dpd,
       CAST(sum(CASE WHEN a.dpd > 90 THEN a.outstanding_amount ELSE 0 END) AS DECIMAL(28,2))
           AS npl_amount,
       {q.money_percent('sum(CASE WHEN a.dpd > 90 THEN a.outstanding_amount ELSE 0 END)',
                        'sum(a.outstanding_amount)')} AS npl_ratio
FROM {_DELINQUENT} a LEFT JOIN collection_cases c ON c.account_id = a.account_id
"""

DELINQUENCY_BY_BRANCH_SQL = f"""
WITH c AS (SELECT account_id, count(*) AS n FROM collection_cases
           WHERE case_status IN ('Active', 'new', 'in_progress') GROUP BY 1)
SELECT a.branch_code, count(*) AS total_accounts,
       CAST(sum(a.outstanding_amount) AS DECIMAL(28,2)) AS total_outstanding,
       CAST(COALESCE(sum(c.n), 0) AS BIGINT) AS active_cases,
       avg(a.dpd) AS avg_dpd,
       CAST(sum(CASE WHEN a.dpd > 90 THEN a.outstanding_amount ELSE 0 END) AS DECIMAL(28,2))
           AS npl_amount,
       {q.money_percent('sum(CASE WHEN a.dpd > 90 THEN a.outstanding_amount ELSE 0 END)',
                        'sum(a.outstanding_amount)')} AS npl_ratio
FROM {_DELINQUENT} a LEFT JOIN c ON c.account_id = a.account_id
GROUP BY a.branch_code
"""

RECENT_COLLECTIONS_SQL = f"""
SELECT CAST(sum(p.payment_amount) AS DECIMAL(28,2)) AS total_collected,
       count(DISTINCT p.account_id) AS accounts_collected
FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
WHERE p.payment_date >= DATE '2025-09-30'
"""

PROMISE_KEPT_RATE_SQL = f"""
SELECT count(*) AS total_ptps, count(*) FILTER (WHERE p.kept_flag) AS kept_ptps,
       {q.count_percent('count(*) FILTER (WHERE p.kept_flag)', 'count(*)')} AS ptp_kept_rate
FROM promise_to_pay p JOIN finance_accounts a ON a.account_id = p.account_id
WHERE p.promise_date >= DATE '2025-09-30'
"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH d AS (
    SELECT sum(outstanding_amount) AS o, count(*) AS n,
           sum(CASE WHEN dpd > 90 THEN outstanding_amount ELSE 0 END) AS npl,
           sum(dpd) AS dpd_sum, count(dpd) AS dpd_n
    FROM {_DELINQUENT}),
p AS (
    SELECT sum(p.payment_amount) AS c
    FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
    WHERE p.payment_date >= DATE '2025-09-30'),
k AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE t.kept_flag) AS kept
    FROM promise_to_pay t JOIN finance_accounts a ON a.account_id = t.account_id
    WHERE t.promise_date >= DATE '2025-09-30')
SELECT CAST(COALESCE(d.o, 0) AS DECIMAL(28,2)) AS total_outstanding,
       CAST(COALESCE(p.c, 0) AS DECIMAL(28,2)) AS total_collected,
       CASE WHEN COALESCE(d.o, 0) > 0 THEN {q.money_percent('COALESCE(p.c, 0)', 'd.o')}
            ELSE CAST(0 AS DECIMAL(20,2)) END AS collection_rate,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS active_accounts,
       CAST(k.n AS BIGINT) AS promises_to_pay,
       COALESCE({q.count_percent('k.kept', 'k.n')}, CAST(0 AS DECIMAL(20,2))) AS ptp_kept_rate,
       CAST(COALESCE(CASE WHEN d.dpd_n > 0 THEN trunc(d.dpd_sum / d.dpd_n) END, 0) AS INTEGER)
           AS avg_dpd,
       COALESCE({q.money_percent('d.npl', 'd.o')}, CAST(0 AS DECIMAL(20,2))) AS npl_ratio
FROM d, p, k
"""

AGING_BUCKETS_SQL = f"""
WITH b AS (
    SELECT CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN '1-30'
                WHEN dpd BETWEEN 31 AND 60 THEN '31-60' WHEN dpd BETWEEN 61 AND 90 THEN '61-90'
                WHEN dpd BETWEEN 91 AND 180 THEN '91-180' ELSE '180+' END AS bucket,
           outstanding_amount
    FROM {_DELINQUENT}),
g AS (SELECT bucket, count(*) AS count, sum(outstanding_amount) AS amount FROM b GROUP BY 1)
SELECT bucket,
       CAST(CASE bucket WHEN 'Current' THEN 1 WHEN '1-30' THEN 2 WHEN '31-60' THEN 3
            WHEN '61-90' THEN 4 WHEN '91-180' THEN 5 ELSE 6 END AS INTEGER) AS bucket_order,
       count, CAST(amount AS DECIMAL(28,2)) AS amount,
       {q.money_percent('amount', '(SELECT sum(outstanding_amount) FROM b)')} AS percentage
FROM g
"""

PRODUCT_NPF_SQL = f"""
SELECT product_type AS product,
       CAST(sum(CASE WHEN dpd > 90 THEN outstanding_amount ELSE 0 END) AS DECIMAL(28,2)) AS amount,
       {q.money_percent('sum(CASE WHEN dpd > 90 THEN outstanding_amount ELSE 0 END)',
                        'sum(outstanding_amount)')} AS npf
FROM finance_accounts GROUP BY product_type
"""

COLLECTOR_SCORECARD_SQL = f"""
WITH c AS (SELECT assigned_collector_id AS id, count(*) AS cases,
                  sum(total_outstanding) AS amount
           FROM collection_cases GROUP BY 1),
p AS (SELECT collected_by AS id, sum(payment_amount) AS collected
      FROM {_PAYMENTS} WHERE payment_date >= DATE '2025-09-30' GROUP BY 1),
k AS (SELECT collector_id AS id, count(*) AS obtained, count(*) FILTER (WHERE kept_flag) AS kept
      FROM promise_to_pay WHERE created_date >= DATE '2025-09-30' GROUP BY 1)
SELECT u.id AS collector_id, {q.full_name('u.first_name', 'u.last_name')} AS name,
       CAST(COALESCE(c.cases, 0) AS BIGINT) AS cases,
       CAST(c.amount AS DECIMAL(28,2)) AS assigned_amount,
       CAST(COALESCE(p.collected, 0) AS DECIMAL(28,2)) AS collected,
       150000 AS target,
       CAST(COALESCE(k.obtained, 0) AS BIGINT) AS ptp_obtained,
       CAST(COALESCE(k.kept, 0) AS BIGINT) AS ptp_kept,
       {q.count_percent('COALESCE(k.kept, 0)', 'COALESCE(k.obtained, 0)')} AS ptp_rate
FROM users u LEFT JOIN c ON c.id = u.id LEFT JOIN p ON p.id = u.id LEFT JOIN k ON k.id = u.id
WHERE u.role = 'collector' AND u.is_active
"""

DAILY_COLLECTIONS_SQL = f"""
WITH p AS (
    SELECT p.* FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
    WHERE p.payment_date = DATE '2025-10-30'),
x AS (
    SELECT DISTINCT activity_id, account_id, activity_type FROM collection_activities
    WHERE activity_datetime >= TIMESTAMP '2025-10-30' AND activity_datetime < TIMESTAMP '2025-10-31'
      AND account_id IN (SELECT account_id FROM p))
SELECT DATE '2025-10-30' AS date, count(DISTINCT account_id) AS accounts,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS collected,
       (SELECT count(DISTINCT activity_id) FROM x) AS calls,
       (SELECT count(DISTINCT activity_id) FROM x WHERE activity_type = 'Visit') AS visits,
       150000 AS target
FROM p HAVING count(*) > 0
"""

COLLECTION_TRENDS_SQL = f"""
WITH s AS (SELECT strftime(d, '%Y-%m-%d') AS date
           FROM range(DATE '2025-09-30', DATE '2025-10-31', INTERVAL 1 DAY) t(d)),
p AS (SELECT strftime(p.payment_date, '%Y-%m-%d') AS date, sum(p.payment_amount) AS collected,
             count(DISTINCT p.account_id) AS accounts
      FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
      WHERE p.payment_date >= DATE '2025-09-30' GROUP BY 1),
k AS (SELECT strftime(t.promise_date, '%Y-%m-%d') AS date, count(*) AS ptp
      FROM promise_to_pay t JOIN finance_accounts a ON a.account_id = t.account_id
      WHERE t.promise_date >= DATE '2025-09-30' GROUP BY 1)
SELECT s.date, CAST(COALESCE(p.collected, 0) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(p.accounts, 0) AS BIGINT) AS accounts,
       CAST(COALESCE(k.ptp, 0) AS BIGINT) AS ptp, 400000 AS target
FROM s LEFT JOIN p ON p.date = s.date LEFT JOIN k ON k.date = s.date
"""

REFERENCE_SQL = {
    "delinquency_summary": DELINQUENCY_SUMMARY_SQL,
    "delinquency_summary_compat": DELINQUENCY_SUMMARY_COMPAT_SQL,
    "delinquency_by_branch": DELINQUENCY_BY_BRANCH_SQL,
    "recent_collections": RECENT_COLLECTIONS_SQL,
    "promise_kept_rate": PROMISE_KEPT_RATE_SQL,
    "portfolio_summary": PORTFOLIO_SUMMARY_SQL,
    "aging_buckets": AGING_BUCKETS_SQL,
    "product_npf": PRODUCT_NPF_SQL,
    "collector_scorecard": COLLECTOR_SCORECARD_SQL,
    "daily_collections": DAILY_COLLECTIONS_SQL,
    "collection_trends": COLLECTION_TRENDS_SQL,
}


def _trend_sql(label: str, start: str) -> str:
    """Reference SQL of a gap-filled trend series from ``start`` to the
    report date; ``label`` is a DuckDB expression over a DATE named ``d``."""
    return f"""
WITH s AS (SELECT DISTINCT {label} AS date
           FROM range(DATE '{start}', DATE '2025-10-31', INTERVAL 1 DAY) t(d)),
pp AS (SELECT p.payment_date AS d, p.payment_amount, p.account_id
       FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
       WHERE p.payment_date >= DATE '{start}'),
c AS (SELECT {label} AS date, sum(payment_amount) AS collected,
             count(DISTINCT account_id) AS accounts FROM pp GROUP BY 1),
kk AS (SELECT t.promise_date AS d FROM promise_to_pay t
       JOIN finance_accounts a ON a.account_id = t.account_id
       WHERE t.promise_date >= DATE '{start}'),
k AS (SELECT {label} AS date, count(*) AS ptp FROM kk GROUP BY 1)
SELECT s.date, CAST(COALESCE(c.collected, 0) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(c.accounts, 0) AS BIGINT) AS accounts,
       CAST(COALESCE(k.ptp, 0) AS BIGINT) AS ptp, 400000 AS target
FROM s LEFT JOIN c ON c.date = s.date LEFT JOIN k ON k.date = s.date
"""


COLLECTION_TRENDS_WEEKLY_SQL = _trend_sql(
    "strftime(d, '%Y') || '-' || lpad(CAST((dayofyear(d) - 1) // 7 + 1 AS VARCHAR), 2, '0')",
    "2025-08-07")
COLLECTION_TRENDS_MONTHLY_SQL = _trend_sql("strftime(d, '%Y-%m')", "2024-10-30")

COLLECTION_TRENDS_BY_BRANCH_SQL = f"""
WITH s AS (SELECT DISTINCT b.branch_code, t.d
           FROM branches b, range(DATE '2025-09-30', DATE '2025-10-31', INTERVAL 1 DAY) t(d)),
c AS (SELECT a.branch_code, p.payment_date AS d, sum(p.payment_amount) AS collected,
             count(DISTINCT p.account_id) AS accounts
      FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
      WHERE p.payment_date >= DATE '2025-09-30' GROUP BY 1, 2),
k AS (SELECT a.branch_code, t.promise_date AS d, count(*) AS ptp
      FROM promise_to_pay t JOIN finance_accounts a ON a.account_id = t.account_id
      WHERE t.promise_date >= DATE '2025-09-30' GROUP BY 1, 2)
SELECT s.branch_code, strftime(s.d, '%Y-%m-%d') AS date,
       CAST(COALESCE(c.collected, 0) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(c.accounts, 0) AS BIGINT) AS accounts,
       CAST(COALESCE(k.ptp, 0) AS BIGINT) AS ptp, 400000 AS target
FROM s LEFT JOIN c ON c.branch_code = s.branch_code AND c.d = s.d
LEFT JOIN k ON k.branch_code = s.branch_code AND k.d = s.d
"""

PORTFOLIO_KPIS_BY_BRANCH_SQL = f"""
WITH codes AS (SELECT DISTINCT branch_code FROM branches),
d AS (SELECT branch_code, sum(outstanding_amount) AS o, count(*) AS n
      FROM {_DELINQUENT} GROUP BY 1),
c AS (SELECT a.branch_code, sum(p.payment_amount) AS c
      FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
      WHERE p.payment_date >= DATE '2025-09-30' GROUP BY 1),
k AS (SELECT a.branch_code, count(*) AS n, count(*) FILTER (WHERE t.kept_flag) AS kept
      FROM promise_to_pay t JOIN finance_accounts a ON a.account_id = t.account_id
      WHERE t.promise_date >= DATE '2025-09-30' GROUP BY 1)
SELECT codes.branch_code, CAST(COALESCE(d.o, 0) AS DECIMAL(28,2)) AS total_outstanding,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS active_accounts,
       CAST(COALESCE(c.c, 0) AS DECIMAL(28,2)) AS total_collected,
       CASE WHEN COALESCE(d.o, 0) > 0 THEN {q.money_percent('COALESCE(c.c, 0)', 'd.o')}
            ELSE CAST(0 AS DECIMAL(20,2)) END AS collection_rate,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS promises_to_pay,
       COALESCE({q.count_percent('k.kept', 'k.n')}, CAST(0 AS DECIMAL(20,2))) AS ptp_kept_rate
FROM codes LEFT JOIN d ON d.branch_code = codes.branch_code
LEFT JOIN c ON c.branch_code = codes.branch_code
LEFT JOIN k ON k.branch_code = codes.branch_code
"""

AGING_BY_BRANCH_SQL = f"""
WITH b AS (
    SELECT branch_code,
           CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN '1-30'
                WHEN dpd BETWEEN 31 AND 60 THEN '31-60' WHEN dpd BETWEEN 61 AND 90 THEN '61-90'
                WHEN dpd BETWEEN 91 AND 180 THEN '91-180' ELSE '180+' END AS bucket,
           outstanding_amount
    FROM {_DELINQUENT}),
g AS (SELECT branch_code, bucket, count(*) AS count, sum(outstanding_amount) AS amount
      FROM b GROUP BY 1, 2),
t AS (SELECT branch_code, sum(outstanding_amount) AS total FROM b GROUP BY 1)
SELECT g.branch_code, g.bucket, g.count, CAST(g.amount AS DECIMAL(28,2)) AS amount,
       {q.money_percent('g.amount', 't.total')} AS percentage
FROM g JOIN t ON t.branch_code IS NOT DISTINCT FROM g.branch_code
"""

PRODUCT_NPF_BY_BRANCH_SQL = f"""
SELECT branch_code, product_type AS product,
       CAST(sum(CASE WHEN dpd > 90 THEN outstanding_amount ELSE 0 END) AS DECIMAL(28,2)) AS amount,
       {q.money_percent('sum(CASE WHEN dpd > 90 THEN outstanding_amount ELSE 0 END)',
                        'sum(outstanding_amount)')} AS npf
FROM finance_accounts GROUP BY branch_code, product_type
"""

COLLECTOR_SCORECARD_BRANCH_SQL = f"""
WITH c AS (SELECT assigned_collector_id AS id, count(*) AS cases,
                  sum(total_outstanding) AS amount
           FROM collection_cases GROUP BY 1),
p AS (SELECT collected_by AS id, sum(payment_amount) AS collected
      FROM {_PAYMENTS} WHERE payment_date >= DATE '2025-09-30' GROUP BY 1),
k AS (SELECT collector_id AS id, count(*) AS obtained, count(*) FILTER (WHERE kept_flag) AS kept
      FROM promise_to_pay WHERE created_date >= DATE '2025-09-30' GROUP BY 1)
SELECT u.id AS collector_id, CAST(COALESCE(c.cases, 0) AS BIGINT) AS cases,
       CAST(c.amount AS DECIMAL(28,2)) AS assigned_amount,
       CAST(COALESCE(p.collected, 0) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(k.obtained, 0) AS BIGINT) AS ptp_obtained,
       CAST(COALESCE(k.kept, 0) AS BIGINT) AS ptp_kept,
       {q.count_percent('COALESCE(k.kept, 0)', 'COALESCE(k.obtained, 0)')} AS ptp_rate
FROM users u LEFT JOIN c ON c.id = u.id LEFT JOIN p ON p.id = u.id LEFT JOIN k ON k.id = u.id
WHERE u.role = 'collector' AND u.is_active AND EXISTS (
    SELECT 1 FROM collection_cases x JOIN finance_accounts a ON a.account_id = x.account_id
    WHERE x.assigned_collector_id = u.id AND a.branch_code = 'BR003')
"""

_DAY_RANGE_PAYMENTS = f"""
    SELECT p.* FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
    WHERE p.payment_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-30'"""

DAILY_COLLECTIONS_RANGE_SQL = f"""
WITH p AS ({_DAY_RANGE_PAYMENTS}),
x AS (SELECT DISTINCT x.activity_id, x.account_id, CAST(x.activity_datetime AS DATE) AS d,
             x.activity_type
      FROM collection_activities x
      WHERE (x.account_id, CAST(x.activity_datetime AS DATE)) IN
            (SELECT account_id, payment_date FROM p)),
xa AS (SELECT d, count(*) AS calls, count(*) FILTER (WHERE activity_type = 'Visit') AS visits
       FROM x GROUP BY 1)
SELECT p.payment_date AS date, count(DISTINCT p.account_id) AS accounts,
       CAST(sum(p.payment_amount) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(max(xa.calls), 0) AS BIGINT) AS calls,
       CAST(COALESCE(max(xa.visits), 0) AS BIGINT) AS visits, 150000 AS target
FROM p LEFT JOIN xa ON xa.d = p.payment_date
GROUP BY p.payment_date
"""

DAILY_COLLECTIONS_COMPAT_SQL = f"""
WITH p AS (
    SELECT p.* FROM {_PAYMENTS} p JOIN finance_accounts a ON a.account_id = p.account_id
    WHERE p.payment_date = DATE '2025-10-30'),
x AS (SELECT DISTINCT activity_id, account_id, activity_type FROM collection_activities
      WHERE activity_datetime >= TIMESTAMP '2025-10-30'
        AND activity_datetime < TIMESTAMP '2025-10-31')
SELECT DATE '2025-10-30' AS date, count(DISTINCT p.account_id) AS accounts,
       CAST(sum(p.payment_amount) AS DECIMAL(28,2)) AS collected,
       count(DISTINCT x.activity_id) AS calls,
       count(DISTINCT CASE WHEN x.activity_type = 'Visit' THEN x.activity_id END) AS visits,
       150000 AS target
FROM p LEFT JOIN x ON x.account_id = p.account_id
HAVING count(*) > 0
"""

REFERENCE_SQL.update({
    "collection_trends_weekly": COLLECTION_TRENDS_WEEKLY_SQL,
    "collection_trends_monthly": COLLECTION_TRENDS_MONTHLY_SQL,
    "collection_trends_by_branch": COLLECTION_TRENDS_BY_BRANCH_SQL,
    "portfolio_kpis_by_branch": PORTFOLIO_KPIS_BY_BRANCH_SQL,
    "aging_by_branch": AGING_BY_BRANCH_SQL,
    "product_npf_by_branch": PRODUCT_NPF_BY_BRANCH_SQL,
    "collector_scorecard_branch": COLLECTOR_SCORECARD_BRANCH_SQL,
    "daily_collections_range": DAILY_COLLECTIONS_RANGE_SQL,
    "daily_collections_compat": DAILY_COLLECTIONS_COMPAT_SQL,
})


def promise_followthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each promise to pay checked against the payments made while it was open."""
    return ops.promise_followthrough(_t(spark, data_dir, "promise_to_pay"),
                                     _t(spark, data_dir, "payment_transactions"))


PROMISE_FOLLOWTHROUGH_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_transactions WHERE transaction_status = 'completed')
SELECT t.ptp_id, t.account_id, t.collector_id, t.created_date, t.promise_date, t.kept_flag,
       CASE WHEN t.promise_date IS NOT NULL THEN CAST(COALESCE((
           SELECT sum(p.payment_amount) FROM p
           WHERE p.account_id = t.account_id AND p.payment_date >= t.created_date
             AND p.payment_date <= t.promise_date), 0) AS DECIMAL(28,2)) END AS paid_in_window,
       CASE WHEN t.promise_date IS NOT NULL THEN COALESCE((
           SELECT sum(p.payment_amount) FROM p
           WHERE p.account_id = t.account_id AND p.payment_date >= t.created_date
             AND p.payment_date <= t.promise_date), 0) > 0 END AS paid_flag,
       t.kept_flag = (CASE WHEN t.promise_date IS NOT NULL THEN COALESCE((
           SELECT sum(p.payment_amount) FROM p
           WHERE p.account_id = t.account_id AND p.payment_date >= t.created_date
             AND p.payment_date <= t.promise_date), 0) > 0 END) AS flag_agrees
FROM promise_to_pay t
"""

REFERENCE_SQL["promise_followthrough"] = PROMISE_FOLLOWTHROUGH_SQL


def collector_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and month: collections, promises and activities."""
    return ops.collector_monthly_performance(_t(spark, data_dir, "users"),
                                             _t(spark, data_dir, "payment_transactions"),
                                             _t(spark, data_dir, "promise_to_pay"),
                                             _t(spark, data_dir, "collection_activities"))


COLLECTOR_MONTHLY_PERFORMANCE_SQL = f"""
WITH pay AS (
    SELECT collected_by AS collector_id, CAST(date_trunc('month', payment_date) AS DATE) AS m,
           count(*) AS payments, sum(payment_amount) AS collected
    FROM {_PAYMENTS} WHERE transaction_status = 'completed' AND collected_by IS NOT NULL
    GROUP BY 1, 2),
ptp AS (
    SELECT collector_id, CAST(date_trunc('month', created_date) AS DATE) AS m,
           count(*) AS obtained, count(*) FILTER (WHERE kept_flag) AS kept
    FROM promise_to_pay WHERE collector_id IS NOT NULL GROUP BY 1, 2),
act AS (
    SELECT collector_id, CAST(date_trunc('month', activity_datetime) AS DATE) AS m,
           count(*) AS activities, count(*) FILTER (WHERE activity_type = 'Visit') AS visits
    FROM (SELECT DISTINCT * FROM collection_activities) WHERE collector_id IS NOT NULL
    GROUP BY 1, 2),
k AS (SELECT collector_id, m FROM pay UNION SELECT collector_id, m FROM ptp
      UNION SELECT collector_id, m FROM act)
SELECT k.collector_id, k.m AS month_start, CAST(COALESCE(pay.payments, 0) AS BIGINT) AS payments,
       CAST(COALESCE(pay.collected, 0) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(ptp.obtained, 0) AS BIGINT) AS ptp_obtained,
       CAST(COALESCE(ptp.kept, 0) AS BIGINT) AS ptp_kept,
       {q.count_percent('ptp.kept', 'ptp.obtained')} AS ptp_rate,
       CAST(COALESCE(act.activities, 0) AS BIGINT) AS activities,
       CAST(COALESCE(act.visits, 0) AS BIGINT) AS visits
FROM k
LEFT JOIN pay ON pay.collector_id = k.collector_id AND pay.m = k.m
LEFT JOIN ptp ON ptp.collector_id = k.collector_id AND ptp.m = k.m
LEFT JOIN act ON act.collector_id = k.collector_id AND act.m = k.m
WHERE k.collector_id IN (SELECT id FROM users)
"""

REFERENCE_SQL["collector_monthly_performance"] = COLLECTOR_MONTHLY_PERFORMANCE_SQL


def collector_workload(spark: SparkSession, data_dir: str,
                       as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Open cases, outstanding and overdue follow-ups per assigned collector."""
    return ops.collector_workload(_t(spark, data_dir, "collection_cases"),
                                  _t(spark, data_dir, "users"), as_of)


COLLECTOR_WORKLOAD_SQL = f"""
SELECT k.assigned_collector_id AS collector_id,
       {q.full_name('u.first_name', 'u.last_name')} AS name, count(*) AS open_cases,
       CAST(sum(k.total_outstanding) AS DECIMAL(28,2)) AS open_outstanding,
       count(*) FILTER (WHERE k.next_action_date < DATE '2025-10-30') AS overdue_actions,
       {q.exact_ratio('sum(DATE ' + "'2025-10-30'" + ' - k.last_contact_date)',
                      'count(k.last_contact_date)', 2)} AS avg_days_since_contact
FROM collection_cases k JOIN users u ON u.id = k.assigned_collector_id
WHERE k.case_status IN ('Active', 'new', 'in_progress')
GROUP BY k.assigned_collector_id, u.first_name, u.last_name
"""

REFERENCE_SQL["collector_workload"] = COLLECTOR_WORKLOAD_SQL
