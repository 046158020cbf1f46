"""Jobs for following up overdue accounts: cures, recoveries, reminders and case checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arrears.functions import sqltext as q
from arrears.operators import followup as ops
from arrears.plans.params import REPORT_DATE
from arrears.sources import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of overdue accounts that are current a month later, and how many relapse."""
    return ops.cure_rates(*_tables(spark, data_dir, "finance_account_snapshots", "finance_accounts"))


def recovery_curves(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Collections on the cases opened in each month, month by month after opening."""
    return ops.recovery_curves(*_tables(spark, data_dir, "collection_cases", "payment_transactions"), as_of)


def promise_reminders(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, days: int = 7) -> DataFrame:
    """Open promises due in the next days per collector, with what was paid since."""
    return ops.promise_reminders(*_tables(spark, data_dir, "promise_to_pay", "payment_transactions", "users",
                                          "finance_accounts", "customers"), as_of, days)


def reconcile_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases that disagree with their accounts, and overdue accounts nobody works on."""
    return ops.reconcile_cases(*_tables(spark, data_dir, "collection_cases", "finance_accounts"))


# Reference SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return with their default parameters.

_OVERDUE = "{0}.dpd > 0 AND {0}.account_status IS DISTINCT FROM 'Closed'"

CURE_RATES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM finance_account_snapshots WHERE snapshot_date = last_day(snapshot_date)),
x AS (SELECT * FROM s QUALIFY count(*) OVER (PARTITION BY account_id, snapshot_date) = 1),
m AS (SELECT a.account_id, a.snapshot_date AS month_end, f.branch_code, f.product_type,
             COALESCE(b.dpd = 0 AND b.account_status IS DISTINCT FROM 'Closed', false) AS cured,
             EXISTS (SELECT 1 FROM x c WHERE c.account_id = a.account_id AND {_OVERDUE.format('c')}
                     AND c.snapshot_date > b.snapshot_date
                     AND c.snapshot_date <= last_day(b.snapshot_date + INTERVAL 3 MONTH)) AS again
      FROM x a JOIN x b ON b.account_id = a.account_id
           AND b.snapshot_date = last_day(CAST(a.snapshot_date + 1 AS DATE))
      JOIN finance_accounts f ON f.account_id = a.account_id
      WHERE {_OVERDUE.format('a')})
SELECT month_end, branch_code, product_type, count(*) AS overdue, count(*) FILTER (WHERE cured) AS cured,
       {q.count_percent('count(*) FILTER (WHERE cured)', 'count(*)')} AS cure_rate,
       CASE WHEN last_day(date_trunc('month', month_end) + INTERVAL 4 MONTH) <= (SELECT max(snapshot_date) FROM s)
            THEN count(*) FILTER (WHERE cured AND again) END AS relapsed
FROM m GROUP BY month_end, branch_code, product_type
"""

_PAID = """(SELECT DISTINCT * FROM payment_transactions
            WHERE transaction_status = 'completed' AND payment_date <= DATE '2025-10-30')"""

RECOVERY_CURVES_SQL = f"""
WITH k AS (SELECT DISTINCT case_id, account_id, created_date, CAST(date_trunc('month', created_date) AS DATE) AS opened
           FROM collection_cases WHERE created_date <= DATE '2025-10-30'),
p AS (SELECT p.transaction_id, p.payment_amount, k.case_id, k.opened,
             date_diff('month', k.opened, p.payment_date) AS n
      FROM {_PAID} p JOIN k ON k.account_id = p.account_id AND k.created_date <= p.payment_date
      QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY k.created_date DESC, k.case_id DESC) = 1),
o AS (SELECT opened, count(*) AS cases FROM k GROUP BY opened),
g AS (SELECT opened, cases, unnest(range(date_diff('month', opened, DATE '2025-10-30') + 1)) AS n FROM o)
SELECT g.opened AS opened_month, CAST(g.n AS INTEGER) AS months_since, g.cases,
       CAST(COALESCE(sum(p.payment_amount) FILTER (WHERE p.n = g.n), 0) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(sum(p.payment_amount), 0) AS DECIMAL(28,2)) AS collected_so_far,
       count(DISTINCT p.case_id) AS paying_cases
FROM g LEFT JOIN p ON p.opened = g.opened AND p.n <= g.n
GROUP BY g.opened, g.n, g.cases
"""

PROMISE_REMINDERS_SQL = f"""
SELECT t.collector_id, CASE WHEN u.id IS NULL THEN 'Unassigned'
            ELSE {q.full_name('u.first_name', 'u.last_name')} END AS collector_name,
       t.ptp_id, t.account_id, CASE WHEN c.customer_id IS NOT NULL
            THEN {q.full_name('c.first_name', 'c.last_name')} END AS customer_name,
       t.promise_date, CAST(t.promise_date - DATE '2025-10-30' AS INTEGER) AS days_left,
       CAST(COALESCE((SELECT sum(p.payment_amount) FROM {_PAID} p WHERE p.account_id = t.account_id
                      AND p.payment_date >= t.created_date), 0) AS DECIMAL(28,2)) AS paid_since
FROM promise_to_pay t LEFT JOIN users u ON u.id = t.collector_id
LEFT JOIN finance_accounts a ON a.account_id = t.account_id
LEFT JOIN customers c ON c.customer_id = a.customer_id
WHERE t.kept_flag IS NULL AND t.created_date <= DATE '2025-10-30'
  AND t.promise_date BETWEEN DATE '2025-10-30' AND DATE '2025-11-06'
"""

RECONCILE_CASES_SQL = """
WITH k AS (SELECT * FROM collection_cases WHERE case_status IN ('Active', 'new', 'in_progress')),
j AS (SELECT a.account_id, k.case_id, a.outstanding_amount AS account_amount, k.total_outstanding AS case_amount,
             a.account_status, a.customer_id AS owner, k.customer_id AS debtor
      FROM k JOIN finance_accounts a ON a.account_id = k.account_id)
SELECT account_id, CAST(NULL AS BIGINT) AS case_id, 'no_open_case' AS finding,
       outstanding_amount AS account_amount, CAST(NULL AS DECIMAL(18,2)) AS case_amount
FROM finance_accounts a
WHERE account_status = 'Delinquent' AND NOT EXISTS (SELECT 1 FROM k WHERE k.account_id = a.account_id)
UNION ALL SELECT account_id, case_id, 'not_delinquent', account_amount, case_amount FROM j
          WHERE account_status IS DISTINCT FROM 'Delinquent'
UNION ALL SELECT account_id, case_id, 'several_open', account_amount, case_amount FROM j
          WHERE EXISTS (SELECT 1 FROM k WHERE k.account_id = j.account_id AND k.case_id <> j.case_id)
UNION ALL SELECT account_id, case_id, 'other_customer', account_amount, case_amount FROM j
          WHERE owner IS DISTINCT FROM debtor
UNION ALL SELECT account_id, case_id, 'amount_differs', account_amount, case_amount FROM j
          WHERE account_amount IS DISTINCT FROM case_amount
"""

REFERENCE_SQL = {
    "cure_rates": CURE_RATES_SQL,
    "recovery_curves": RECOVERY_CURVES_SQL,
    "promise_reminders": PROMISE_REMINDERS_SQL,
    "reconcile_cases": RECONCILE_CASES_SQL,
}
