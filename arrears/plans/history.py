"""Jobs over the account history: month-end close, bucket migration, timelines and exposure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import sqltext as q
from arrears.operators import history as ops
from arrears.plans.params import MONTH_END, REPORT_DATE
from arrears.sources import SCHEMAS, read_table
from arrears.sources.sinks import dataset_path, path_exists, run_path, write_table
from arrears.sources.tables import table_path

HISTORY = "finance_account_snapshots"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts moving between overdue buckets from month end to month end."""
    return ops.roll_rates(_t(spark, data_dir, HISTORY), _t(spark, data_dir, "finance_accounts"))


def close_month(spark: SparkSession, data_dir: str, snapshot_date: dt.date = MONTH_END,
                out_dir: str | None = None) -> DataFrame:
    """Store the present portfolio as a month-end snapshot; returns the whole history.

    The history is a table partitioned by date in ``out_dir`` (default: a fresh
    folder), which ``roll_rates`` can read as its data folder's table. Where ``out_dir``
    already holds a complete history, only the closed date is replaced; otherwise the
    history of ``data_dir`` is taken over first.
    """
    path = table_path(out_dir or run_path(spark, "history"), HISTORY)
    closed = ops.present_snapshot(_t(spark, data_dir, "finance_accounts"), snapshot_date)
    if path_exists(spark, f"{path}/_SUCCESS"):
        write_table(closed.drop("snapshot_date"), f"{path}/snapshot_date={snapshot_date}")
    else:
        kept = _t(spark, data_dir, HISTORY).filter(F.col("snapshot_date") != F.lit(snapshot_date))
        write_table(kept.unionByName(closed), path, ["snapshot_date"])
    return spark.read.schema(SCHEMAS[HISTORY]).parquet(path).select(SCHEMAS[HISTORY].fieldNames())


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's activities, promises and payments in time order."""
    return ops.account_timeline(*(_t(spark, data_dir, n) for n in (
        "collection_activities", "promise_to_pay", "payment_transactions")))


def contact_effectiveness(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """How often each kind of activity is followed by a payment within ``days``."""
    return ops.contact_effectiveness(_t(spark, data_dir, "collection_activities"),
                                     _t(spark, data_dir, "payment_transactions"), days)


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each person owes, customers with one national id taken together."""
    return ops.customer_exposure(*(_t(spark, data_dir, n) for n in (
        "customers", "finance_accounts", "collection_cases")))


def collector_targets_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each collector's monthly collections against their own target."""
    return ops.collector_targets_vs_actual(*(_t(spark, data_dir, n) for n in (
        "collectors", "collector_performance", "payment_transactions")))


def refresh_cases(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                  out_dir: str | None = None) -> DataFrame:
    """Write the next case table with last payment and contact dates up to date.

    It goes to ``out_dir`` (default: a fresh folder) under the table's own name, so the
    worklist jobs can read it. ``out_dir`` must not be ``data_dir``.
    """
    cases = ops.refresh_cases(*(_t(spark, data_dir, n) for n in (
        "collection_cases", "payment_transactions", "collection_activities")), as_of)
    out = out_dir or run_path(spark, "cases")
    write_table(cases, table_path(out, "collection_cases"))
    return _t(spark, out, "collection_cases")


def daily_report_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily report of every day, in folders by month; a rerun replaces them."""
    archive = ops.daily_report_archive(*(_t(spark, data_dir, n) for n in (
        "collection_activities", "collection_cases", "customers", "users",
        "payment_transactions", "finance_accounts")))
    out = out_dir or dataset_path(spark, "daily_report_archive", data_dir)
    write_table(archive.withColumn("report_month", F.date_format("report_date", "yyyy-MM"))
                .repartition("report_month"), out, ["report_month"])
    return spark.read.schema(archive.schema).parquet(out).select(archive.columns)


# Reference SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return with their default parameters.

_PAYMENTS = "(SELECT DISTINCT * FROM payment_transactions)"
_ACTIVITIES = "(SELECT DISTINCT * FROM collection_activities)"


def _bucket(dpd: str) -> str:
    return (f"CASE WHEN {dpd} = 0 THEN 'Current' WHEN {dpd} BETWEEN 1 AND 30 THEN '1-30' "
            f"WHEN {dpd} BETWEEN 31 AND 60 THEN '31-60' WHEN {dpd} BETWEEN 61 AND 90 THEN '61-90' "
            f"WHEN {dpd} BETWEEN 91 AND 180 THEN '91-180' ELSE '180+' END")


def _known(text: str) -> str:
    return f"COALESCE(NULLIF({text}, ''), 'unknown')"


ROLL_RATES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM finance_account_snapshots WHERE snapshot_date = last_day(snapshot_date)),
single AS (SELECT * FROM s WHERE (account_id, snapshot_date) IN (
    SELECT (account_id, snapshot_date) FROM s GROUP BY account_id, snapshot_date HAVING count(*) = 1)),
moves AS (
    SELECT a.snapshot_date AS month_end, f.branch_code, f.product_type, {_bucket('a.dpd')} AS from_bucket,
           CASE WHEN b.account_status = 'Closed' THEN 'Closed' ELSE {_bucket('b.dpd')} END AS to_bucket,
           a.outstanding_amount
    FROM single a JOIN single b ON a.account_id = b.account_id
         AND b.snapshot_date = last_day(CAST(a.snapshot_date + 1 AS DATE))
    JOIN finance_accounts f ON f.account_id = a.account_id
    WHERE a.account_status IS DISTINCT FROM 'Closed'),
g AS (SELECT month_end, branch_code, product_type, from_bucket, to_bucket, count(*) AS accounts,
             CAST(sum(outstanding_amount) AS DECIMAL(28,2)) AS amount FROM moves GROUP BY ALL),
t AS (SELECT *, sum(accounts) OVER (PARTITION BY month_end, branch_code, product_type, from_bucket) AS n FROM g)
SELECT month_end, branch_code, product_type, from_bucket, to_bucket, accounts, amount,
       {q.count_percent('accounts', 'n')} AS roll_rate
FROM t
"""

CLOSE_MONTH_SQL = """
SELECT account_id, snapshot_date, dpd, outstanding_amount, account_status
FROM finance_account_snapshots WHERE snapshot_date <> DATE '2025-10-31'
UNION ALL
SELECT account_id, DATE '2025-10-31', dpd, outstanding_amount, account_status FROM finance_accounts
"""

ACCOUNT_TIMELINE_SQL = f"""
WITH e AS (
    SELECT account_id, 'activity' AS event_type, activity_id AS event_id, activity_datetime AS event_time,
           activity_type AS detail, promise_amount AS amount, promise_date AS due_date, 0 AS paid
    FROM {_ACTIVITIES}
    UNION ALL
    SELECT account_id, 'promise', ptp_id, CAST(created_date AS TIMESTAMP), NULL, NULL, promise_date, 0
    FROM promise_to_pay
    UNION ALL
    SELECT account_id, 'payment', transaction_id, CAST(payment_date AS TIMESTAMP), transaction_status,
           payment_amount, NULL, CASE WHEN transaction_status = 'completed' THEN payment_amount ELSE 0 END
    FROM {_PAYMENTS})
SELECT account_id, row_number() OVER w AS seq, event_type, event_id, event_time, detail, amount, due_date,
       CAST(sum(COALESCE(paid, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS collected_so_far
FROM e WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_type, event_id)
"""

CONTACT_EFFECTIVENESS_SQL = f"""
WITH a AS (
    SELECT {_known('activity_type')} AS activity_type, {_known('activity_result')} AS activity_result,
           EXISTS (SELECT 1 FROM payment_transactions p
                   WHERE p.account_id = x.account_id AND p.transaction_status = 'completed'
                     AND p.payment_date BETWEEN CAST(x.activity_datetime AS DATE)
                         AND CAST(x.activity_datetime AS DATE) + 7) AS hit
    FROM {_ACTIVITIES} x)
SELECT activity_type, activity_result, count(*) AS activities, count(*) FILTER (hit) AS followed,
       {q.count_percent('count(*) FILTER (hit)', 'count(*)')} AS follow_rate
FROM a GROUP BY activity_type, activity_result
"""

CUSTOMER_EXPOSURE_SQL = """
WITH p AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY COALESCE(
        'n' || NULLIF(trim(national_id), ''), 'c' || customer_id)) AS person_id
    FROM customers),
a AS (
    SELECT p.person_id, f.*, (SELECT count(*) FROM collection_cases c WHERE c.account_id = f.account_id
                              AND c.case_status IN ('Active', 'new', 'in_progress')) AS n_cases
    FROM finance_accounts f JOIN p USING (customer_id)),
s AS (
    SELECT person_id, count(*) AS accounts, sum(outstanding_amount) AS total,
           sum(outstanding_amount) FILTER (account_status = 'Delinquent') AS late,
           sum(outstanding_amount) FILTER (account_status = 'Delinquent' AND dpd > 90) AS npl,
           max(dpd) AS max_dpd, sum(n_cases) AS n_cases
    FROM a GROUP BY person_id)
SELECT p.person_id, count(*) AS customer_count, COALESCE(any_value(accounts), 0) AS accounts,
       CAST(COALESCE(any_value(total), 0) AS DECIMAL(28,2)) AS total_outstanding,
       CAST(COALESCE(any_value(late), 0) AS DECIMAL(28,2)) AS delinquent_outstanding,
       CAST(COALESCE(any_value(npl), 0) AS DECIMAL(28,2)) AS npl_amount,
       any_value(max_dpd) AS max_dpd, CAST(COALESCE(any_value(n_cases), 0) AS BIGINT) AS active_cases
FROM p LEFT JOIN s ON p.person_id = s.person_id GROUP BY p.person_id
"""

COLLECTOR_TARGETS_VS_ACTUAL_SQL = f"""
WITH p AS (SELECT collected_by AS collector_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
                  sum(payment_amount) AS collected FROM {_PAYMENTS} GROUP BY ALL),
t AS (SELECT collector_id, CAST(date_trunc('month', performance_date) AS DATE) AS month, target_amount
      FROM collector_performance
      QUALIFY row_number() OVER (PARTITION BY collector_id, month
                                 ORDER BY performance_date DESC, target_amount DESC NULLS LAST) = 1),
m AS (SELECT collector_id, month, CAST(COALESCE(collected, 0) AS DECIMAL(28,2)) AS collected,
             CAST(COALESCE(target_amount, 150000) AS DECIMAL(18,2)) AS target_amount
      FROM p FULL JOIN t USING (collector_id, month))
SELECT collector_id, month, employee_name, collected, target_amount,
       CAST(CASE WHEN target_amount > 0 THEN {q.money_percent('collected', 'target_amount')} ELSE 0 END
            AS DECIMAL(20,2)) AS achievement_percentage
FROM m JOIN collectors USING (collector_id)
"""

REFRESH_CASES_SQL = """
SELECT case_id, account_id, customer_id, assigned_collector_id, case_status, priority_level,
       total_outstanding, created_date,
       greatest(last_payment_date, (SELECT max(payment_date) FROM payment_transactions p
           WHERE p.account_id = c.account_id AND transaction_status = 'completed'
             AND payment_date <= DATE '2025-10-30')) AS last_payment_date,
       greatest(last_contact_date, (SELECT max(CAST(activity_datetime AS DATE)) FROM collection_activities a
           WHERE a.case_id = c.case_id AND CAST(activity_datetime AS DATE) <= DATE '2025-10-30'))
           AS last_contact_date,
       next_action_date
FROM collection_cases c
"""

DAILY_REPORT_ARCHIVE_SQL = f"""
WITH a AS (
    SELECT CAST(activity_datetime AS DATE) AS d, {_known('activity_type')} AS t,
           {_known('activity_result')} AS r
    FROM {_ACTIVITIES} x JOIN collection_cases USING (case_id) JOIN customers USING (customer_id)
    JOIN users u ON u.id = x.collector_id),
p AS (
    SELECT payment_date AS d, {_known('payment_method')} AS m, payment_amount
    FROM {_PAYMENTS} JOIN finance_accounts USING (account_id) JOIN customers USING (customer_id)
    WHERE transaction_status = 'completed'),
ad AS (SELECT d, count(*) AS n, histogram(t) AS types, histogram(r) AS results FROM a GROUP BY d),
pd AS (SELECT d, count(*) AS n, sum(payment_amount) AS amount, histogram(m) AS methods FROM p GROUP BY d)
SELECT d AS report_date, COALESCE(ad.n, 0) AS total_activities, COALESCE(pd.n, 0) AS total_payments,
       CAST(COALESCE(amount, 0) AS DECIMAL(28,2)) AS total_amount_collected,
       COALESCE(types, MAP {{}}) AS activities_by_type, COALESCE(results, MAP {{}}) AS activities_by_result,
       COALESCE(methods, MAP {{}}) AS payment_methods
FROM ad FULL JOIN pd USING (d)
"""

REFERENCE_SQL = {
    "roll_rates": ROLL_RATES_SQL,
    "close_month": CLOSE_MONTH_SQL,
    "account_timeline": ACCOUNT_TIMELINE_SQL,
    "contact_effectiveness": CONTACT_EFFECTIVENESS_SQL,
    "customer_exposure": CUSTOMER_EXPOSURE_SQL,
    "collector_targets_vs_actual": COLLECTOR_TARGETS_VS_ACTUAL_SQL,
    "refresh_cases": REFRESH_CASES_SQL,
    "daily_report_archive": DAILY_REPORT_ARCHIVE_SQL,
}
