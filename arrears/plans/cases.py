"""Daily report, case worklist and account detail jobs."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.functions import sqltext as q
from arrears.operators import cases as ops
from arrears.plans.params import MONTH_START, PAGE_SIZE, REPORT_DATE
from arrears.sources import SCHEMAS, read_table
from arrears.sources.pages import read_page, write_sorted
from arrears.sources.sinks import dataset_path, run_path, write_table

WORKLIST = StructType([SCHEMAS["collection_cases"][c] for c in (
    "case_id", "created_date", "case_status", "total_outstanding")])


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _day_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_t(spark, data_dir, n) for n in ("collection_activities", "collection_cases",
                                             "customers", "users")]


def daily_activities(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DATE,
                     collector: int | str | None = None) -> DataFrame:
    """The day's activities with customer names and the collector's name.

    Customer names are given in both the Latin and the Arabic columns.
    """
    return ops.day_activities(*_day_inputs(spark, data_dir), day, None, collector)


def daily_payments(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DATE) -> DataFrame:
    """The day's completed payments with customer names and riyal text."""
    return ops.day_payments(_t(spark, data_dir, "payment_transactions"),
                            _t(spark, data_dir, "finance_accounts"),
                            _t(spark, data_dir, "customers"), day).select(
        "transaction_id", "payment_amount", "amount_formatted", "payment_method",
        "customer_name", "customer_name_ar", "receipt_number")


def _summary(spark: SparkSession, data_dir: str, day: dt.date,
             collector: int | str | None) -> DataFrame:
    return ops.daily_summary(*_day_inputs(spark, data_dir),
                             _t(spark, data_dir, "payment_transactions"),
                             _t(spark, data_dir, "finance_accounts"), day, collector)


def daily_summary_collector(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DATE,
                            collector: int | str = 1) -> DataFrame:
    """One collector's daily summary beside all of the day's payments."""
    return _summary(spark, data_dir, day, collector).drop("total_amount_formatted",
                                                         "total_promise_formatted")


def daily_summary_history(spark: SparkSession, data_dir: str, start: dt.date = MONTH_START,
                          end: dt.date = REPORT_DATE) -> DataFrame:
    """The daily summary row for every day of a range, in one job."""
    return ops.daily_summary_range(*_day_inputs(spark, data_dir),
                                   _t(spark, data_dir, "payment_transactions"),
                                   _t(spark, data_dir, "finance_accounts"), start, end)


def daily_breakdown(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DATE,
                    collector: int | str | None = None) -> DataFrame:
    """Counts by activity type, activity result and payment method."""
    acts = ops.day_activities(*_day_inputs(spark, data_dir), day, None, collector)
    pays = ops.day_payments(_t(spark, data_dir, "payment_transactions"),
                            _t(spark, data_dir, "finance_accounts"),
                            _t(spark, data_dir, "customers"), day)
    return ops.daily_breakdown(acts, pays)


def daily_collection_report(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DATE,
                            collector: int | str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """The daily report entry point.

    Stores the day's activity list, payment list, summary row and
    breakdown under ``out_dir`` (default: the shared work folder), in a
    folder for the date and the collector (or ``all``), which a rerun
    replaces even with nothing to report. Returns the stored summary row.
    """
    out = out_dir or dataset_path(spark, "daily_collection_report", data_dir)
    folder = f"report_date={day}/scope={'all' if collector is None else collector}"
    acts = ops.day_activities(*_day_inputs(spark, data_dir), day, None, collector)
    pays = ops.day_payments(_t(spark, data_dir, "payment_transactions"),
                            _t(spark, data_dir, "finance_accounts"),
                            _t(spark, data_dir, "customers"), day)
    # The day's rows feed four outputs; keep them rather than re-reading
    # and re-joining the day for each.
    acts = acts.persist(StorageLevel.MEMORY_AND_DISK)
    pays = pays.persist(StorageLevel.MEMORY_AND_DISK)
    parts = {
        "activities": acts,
        "payments": pays,
        "breakdown": ops.daily_breakdown(acts, pays),
        "summary": ops.labelled_summary(acts, pays, day, collector),
    }
    try:
        for name, df in parts.items():
            write_table(df.drop("report_date"), f"{out}/{name}/{folder}")
    finally:
        acts.unpersist()
        pays.unpersist()
    return spark.read.parquet(f"{out}/summary/{folder}").select(F.lit(day).alias("report_date"), "collector", "total_activities", "total_payments",
                         "total_amount_collected", "promises_to_pay", "total_promise_amount",
                         "total_amount_formatted", "total_promise_formatted")


def _worklist_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_t(spark, data_dir, n) for n in ("collection_cases", "customers", "finance_accounts")]


def case_worklist(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                  status: str = "all", search: str | None = None) -> DataFrame:
    """The full case worklist."""
    return ops.case_worklist(*_worklist_inputs(spark, data_dir), _t(spark, data_dir, "users"),
                             as_of, status, search)


def worklist_search(spark: SparkSession, data_dir: str, status: str = "Closed",
                    search: str = "alh") -> DataFrame:
    """Worklist cases matching a status alias and a name or id search."""
    return ops.worklist_matches(*_worklist_inputs(spark, data_dir), status, search).select(
        "case_id", "case_status", "first_name", "last_name")


def store_worklist(spark: SparkSession, data_dir: str, status: str = "all",
                   search: str | None = None, sort_by: str = "created_date",
                   sort_order: str = "desc", out_dir: str | None = None) -> str:
    """Store the sorted worklist, so that any of its pages can be read alone; return its folder."""
    matches = ops.worklist_matches(*_worklist_inputs(spark, data_dir), status, search)
    out = out_dir or run_path(spark, "worklists")
    write_sorted(matches, out, ops.sort_keys(sort_by, sort_order, matches.columns), WORKLIST.fieldNames())
    return out


def worklist_page(spark: SparkSession, data_dir: str, status: str = "all",
                  search: str | None = None, sort_by: str = "total_outstanding",
                  sort_order: str = "asc", page: int = 2, limit: int = 50,
                  stored: str | None = None) -> DataFrame:
    """One sorted page of the worklist.

    A single early page is found among the matches directly. To turn many pages, or
    deep ones, pass the folder of :func:`store_worklist` as ``stored``: its filters and
    order then hold, and only the rows on the page are read.
    """
    if stored:
        rows = read_page(spark, stored, WORKLIST, page, limit)[0]
    else:
        rows = ops.worklist_page(*_worklist_inputs(spark, data_dir), status, search, sort_by,
                                 sort_order, page, limit)
    return rows.select("page_rank", "case_id", "total_outstanding").orderBy("page_rank")


def worklist_summary(spark: SparkSession, data_dir: str, status: str = "all",
                     search: str | None = None, limit: int = PAGE_SIZE,
                     scope: str = "all", page: int = 1) -> DataFrame:
    """Worklist totals: case and page counts, per-status cases and amounts."""
    matches = ops.worklist_matches(*_worklist_inputs(spark, data_dir), status, search)
    page_rows = None if scope == "all" else ops.page_of(matches, page=page, limit=limit)
    return ops.worklist_summary(matches, limit, page_rows)


def accounts_worklist(spark: SparkSession, data_dir: str, status: str = "Active",
                      search: str | None = None, page: int = 1, limit: int = PAGE_SIZE,
                      sort_by: str = "created_date", sort_order: str = "desc",
                      out_dir: str | None = None, stored: str | None = None) -> DataFrame:
    """The worklist entry point: one page plus paging totals.

    The tables are joined once, for the sorted worklist; the page and the totals come from
    it. Pass the folder of an earlier :func:`store_worklist` as ``stored`` to save that too.

    The page's own summary (cases and outstanding per status over the
    page's rows, beside the totals over all matches) is stored as
    ``page_summary`` under ``out_dir`` (default: a place of this page's own in the shared
    work folder).
    """
    out = out_dir or dataset_path(spark, "accounts_worklist", data_dir, status=status, search=search, page=page,
                                  limit=limit, sort_by=sort_by, sort_order=sort_order)
    folder = stored or store_worklist(spark, data_dir, status, search, sort_by, sort_order)
    rows, total = read_page(spark, folder, WORKLIST, page, limit)
    write_table(ops.worklist_summary(None, limit, rows, total), f"{out}/page_summary")
    return ops.accounts_worklist(rows, total, page, limit)


def recent_payments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The latest payments of every account."""
    return ops.recent_payments(_t(spark, data_dir, "payment_transactions"),
                               _t(spark, data_dir, "finance_accounts"), n)


def case_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case's activity history in time order."""
    return ops.case_activities(_t(spark, data_dir, "collection_cases"),
                               _t(spark, data_dir, "collection_activities"),
                               _t(spark, data_dir, "users"))


def account_detail(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                   case_ids: list[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """Account detail per case: names, days overdue, activity and payment counts.

    The detail behind it is stored under ``out_dir`` (default: a place of this
    selection's own in the shared work folder): each selected case with all fields
    of its customer and account (``cases``), its activity history as rows in
    time order (``activities``) and its account's latest ten payments as one
    nested list (``payments``, newest first).
    """
    cases, customers, accounts = _worklist_inputs(spark, data_dir)
    activities = _t(spark, data_dir, "collection_activities")
    payments = _t(spark, data_dir, "payment_transactions")
    users = _t(spark, data_dir, "users")
    out = out_dir or dataset_path(spark, "account_detail", data_dir,
                                  case_ids=None if case_ids is None else sorted(set(case_ids)))
    chosen = cases if case_ids is None else cases.filter(F.col("case_id").isin(case_ids))
    write_table(ops.case_profiles(chosen, customers, accounts), f"{out}/cases")
    write_table(ops.case_activities(chosen, activities, users), f"{out}/activities")
    mine = accounts.join(chosen.select("account_id"), "account_id", "left_semi")
    write_table(ops.latest_payment_lists(ops.recent_payments(payments, mine)), f"{out}/payments")
    return ops.account_detail(cases, customers, accounts, users, activities, payments, as_of,
                              case_ids)


def collector_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and day: activities, visits and promises."""
    return ops.collector_activity_history(_t(spark, data_dir, "collection_activities"),
                                          _t(spark, data_dir, "users"))


# Reference SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return with their default parameters.

_DAY_ACTIVITIES = f"""
    SELECT DISTINCT x.activity_id, x.activity_type, x.activity_result, x.activity_datetime,
           {q.full_name('c.first_name', 'c.last_name')} AS customer_name,
           {q.full_name('c.first_name_ar', 'c.last_name_ar')} AS customer_name_ar,
           {q.full_name('u.first_name', 'u.last_name')} AS collector_name,
           x.promise_amount, x.notes, x.collector_id
    FROM collection_activities x
    JOIN collection_cases k ON k.case_id = x.case_id
    JOIN customers c ON c.customer_id = k.customer_id
    JOIN users u ON u.id = x.collector_id
    WHERE x.activity_datetime >= TIMESTAMP '2025-10-30'
      AND x.activity_datetime < TIMESTAMP '2025-10-31'"""

_DAY_PAYMENTS = f"""
    SELECT DISTINCT p.transaction_id, p.payment_amount, {q.sar_text('p.payment_amount')}
               AS amount_formatted, p.payment_method,
           {q.full_name('c.first_name', 'c.last_name')} AS customer_name,
           {q.full_name('c.first_name_ar', 'c.last_name_ar')} AS customer_name_ar,
           p.receipt_number
    FROM payment_transactions p
    JOIN finance_accounts a ON a.account_id = p.account_id
    JOIN customers c ON c.customer_id = a.customer_id
    WHERE p.payment_date = DATE '2025-10-30' AND p.transaction_status = 'completed'"""

DAILY_ACTIVITIES_SQL = f"""
SELECT activity_id, activity_type, activity_result, activity_datetime, customer_name,
       customer_name_ar, collector_name, promise_amount, notes
FROM ({_DAY_ACTIVITIES})
"""

DAILY_PAYMENTS_SQL = _DAY_PAYMENTS

DAILY_SUMMARY_COLLECTOR_SQL = f"""
WITH a AS (SELECT * FROM ({_DAY_ACTIVITIES}) WHERE collector_id = 1),
p AS ({_DAY_PAYMENTS})
SELECT DATE '2025-10-30' AS report_date, '1' AS collector,
       (SELECT count(*) FROM a) AS total_activities,
       (SELECT count(*) FROM p) AS total_payments,
       CAST(COALESCE((SELECT sum(payment_amount) FROM p), 0) AS DECIMAL(28,2))
           AS total_amount_collected,
       (SELECT count(*) FROM a WHERE promise_amount > 0) AS promises_to_pay,
       CAST(COALESCE((SELECT sum(promise_amount) FROM a), 0) AS DECIMAL(28,2))
           AS total_promise_amount
"""

DAILY_BREAKDOWN_SQL = f"""
WITH a AS ({_DAY_ACTIVITIES}), p AS ({_DAY_PAYMENTS}),
v AS (SELECT 'activity_type' AS dimension, activity_type AS value FROM a
      UNION ALL SELECT 'activity_result', activity_result FROM a
      UNION ALL SELECT 'payment_method', payment_method FROM p)
SELECT dimension, CASE WHEN value IS NULL OR value = '' THEN 'unknown' ELSE value END AS value,
       count(*) AS count
FROM v GROUP BY 1, 2
"""

CASE_WORKLIST_SQL = f"""
SELECT k.case_id, 'CASE' || lpad(CAST(k.case_id AS VARCHAR), 5, '0') AS case_number,
       {q.full_name('c.first_name', 'c.last_name')} AS customer_name, c.national_id,
       c.risk_category, a.product_type, CAST(COALESCE(a.dpd, 0) AS INTEGER) AS dpd, a.bucket,
       k.case_status, k.priority_level, k.total_outstanding,
       {q.sar_text('k.total_outstanding')} AS outstanding_formatted, k.created_date,
       k.last_payment_date, k.last_contact_date, k.next_action_date,
       CASE WHEN u.id IS NULL THEN 'Unassigned'
            ELSE {q.full_name('u.first_name', 'u.last_name')} END AS assigned_collector,
       CAST(COALESCE(DATE '2025-10-30' - k.last_payment_date, 0) AS INTEGER) AS days_overdue
FROM collection_cases k
JOIN customers c ON c.customer_id = k.customer_id
JOIN finance_accounts a ON a.account_id = k.account_id
LEFT JOIN users u ON u.id = k.assigned_collector_id
"""

RECENT_PAYMENTS_SQL = f"""
WITH p AS (
    SELECT DISTINCT p.* FROM payment_transactions p
    JOIN finance_accounts a ON a.account_id = p.account_id),
r AS (
    SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id
                ORDER BY payment_date DESC, transaction_id) AS INTEGER) AS rank,
           transaction_id, payment_date, payment_amount, transaction_status, payment_method,
           {q.sar_text('payment_amount')} AS amount_formatted
    FROM p)
SELECT * FROM r WHERE rank <= 10
"""

CASE_ACTIVITIES_SQL = f"""
WITH x AS (SELECT DISTINCT * FROM collection_activities
           WHERE case_id IN (SELECT case_id FROM collection_cases))
SELECT x.case_id, CAST(row_number() OVER (PARTITION BY x.case_id
           ORDER BY x.activity_datetime, x.activity_id) AS INTEGER) AS seq,
       x.activity_id, x.activity_datetime, x.activity_type, x.activity_result,
       x.promise_amount, x.promise_date, x.notes,
       CASE WHEN u.id IS NULL THEN 'Unknown'
            ELSE {q.full_name('u.first_name', 'u.last_name')} END AS collector_name
FROM x LEFT JOIN users u ON u.id = x.collector_id
"""

WORKLIST_SUMMARY_SQL = """
WITH m AS (
    SELECT k.* FROM collection_cases k
    JOIN customers c ON c.customer_id = k.customer_id
    JOIN finance_accounts a ON a.account_id = k.account_id)
SELECT case_status, count(*) AS status_cases,
       CAST(sum(total_outstanding) AS DECIMAL(28,2)) AS status_outstanding,
       (SELECT count(*) FROM m) AS total_cases,
       CAST(ceil((SELECT count(*) FROM m) / 20.0) AS BIGINT) AS total_pages
FROM m GROUP BY case_status
"""

COLLECTOR_ACTIVITY_HISTORY_SQL = """
SELECT x.collector_id, CAST(x.activity_datetime AS DATE) AS activity_date,
       count(*) AS activities, count(*) FILTER (WHERE x.activity_type = 'Visit') AS visits,
       count(*) FILTER (WHERE x.promise_amount > 0) AS promises_to_pay,
       CAST(COALESCE(sum(x.promise_amount), 0) AS DECIMAL(28,2)) AS total_promise_amount
FROM (SELECT DISTINCT * FROM collection_activities) x
WHERE x.collector_id IN (SELECT id FROM users)
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "daily_activities": DAILY_ACTIVITIES_SQL,
    "daily_payments": DAILY_PAYMENTS_SQL,
    "daily_summary_collector": DAILY_SUMMARY_COLLECTOR_SQL,
    "daily_breakdown": DAILY_BREAKDOWN_SQL,
    "case_worklist": CASE_WORKLIST_SQL,
    "recent_payments": RECENT_PAYMENTS_SQL,
    "case_activities": CASE_ACTIVITIES_SQL,
    "worklist_summary": WORKLIST_SUMMARY_SQL,
    "collector_activity_history": COLLECTOR_ACTIVITY_HISTORY_SQL,
}

_MATCHES = """
    SELECT k.*, c.first_name, c.last_name FROM collection_cases k
    JOIN customers c ON c.customer_id = k.customer_id
    JOIN finance_accounts a ON a.account_id = k.account_id"""

WORKLIST_SEARCH_SQL = """
SELECT k.case_id, k.case_status, c.first_name, c.last_name
FROM collection_cases k
JOIN customers c ON c.customer_id = k.customer_id
JOIN finance_accounts a ON a.account_id = k.account_id
WHERE k.case_status IN ('resolved', 'closed')
  AND (c.first_name ILIKE '%alh%' OR c.last_name ILIKE '%alh%' OR c.first_name_ar ILIKE '%alh%'
       OR c.last_name_ar ILIKE '%alh%' OR c.national_id ILIKE '%alh%')
"""

WORKLIST_PAGE_SQL = f"""
WITH r AS (SELECT row_number() OVER (ORDER BY total_outstanding ASC NULLS LAST, case_id) AS n,
                  case_id, total_outstanding FROM ({_MATCHES}))
SELECT CAST(n - 50 AS INTEGER) AS page_rank, case_id, total_outstanding
FROM r WHERE n BETWEEN 51 AND 100
"""

ACCOUNTS_WORKLIST_SQL = f"""
WITH m AS (SELECT * FROM ({_MATCHES}) WHERE case_status IN ('new', 'in_progress')),
r AS (SELECT row_number() OVER (ORDER BY created_date DESC NULLS LAST, case_id) AS n, *
      FROM m),
t AS (SELECT count(*) AS total FROM m)
SELECT CAST(r.n AS INTEGER) AS page_rank, r.case_id,
       'CASE' || lpad(CAST(r.case_id AS VARCHAR), 5, '0') AS case_number, r.created_date,
       r.case_status, r.total_outstanding, t.total AS total_cases,
       CAST(ceil(t.total / 20.0) AS BIGINT) AS total_pages,
       1 < ceil(t.total / 20.0) AS has_next_page, false AS has_prev_page
FROM r, t WHERE r.n <= 20
"""

ACCOUNT_DETAIL_SQL = f"""
WITH x AS (SELECT case_id, count(DISTINCT activity_id) AS n FROM collection_activities
           GROUP BY 1),
p AS (SELECT account_id, count(DISTINCT transaction_id) AS n, max(payment_date) AS latest
      FROM payment_transactions GROUP BY 1)
SELECT k.case_id, {q.full_name('c.first_name', 'c.last_name')} AS customer_name, k.account_id,
       CASE WHEN u.id IS NULL THEN 'Unassigned'
            ELSE {q.full_name('u.first_name', 'u.last_name')} END AS collector_name,
       CAST(COALESCE(DATE '2025-10-30' - k.last_payment_date, 0) AS INTEGER) AS days_overdue,
       COALESCE(x.n, 0) AS activity_count, least(COALESCE(p.n, 0), 10) AS payment_count,
       p.latest AS latest_payment_date
FROM collection_cases k
JOIN customers c ON c.customer_id = k.customer_id
JOIN finance_accounts a ON a.account_id = k.account_id
LEFT JOIN users u ON u.id = k.assigned_collector_id
LEFT JOIN x ON x.case_id = k.case_id
LEFT JOIN p ON p.account_id = k.account_id
"""

DAILY_SUMMARY_HISTORY_SQL = f"""
WITH s AS (SELECT CAST(d AS DATE) AS report_date
           FROM range(DATE '2025-10-01', DATE '2025-10-31', INTERVAL 1 DAY) t(d)),
a AS (SELECT DISTINCT x.activity_id, CAST(x.activity_datetime AS DATE) AS d, x.promise_amount
      FROM collection_activities x
      JOIN collection_cases k ON k.case_id = x.case_id
      JOIN customers c ON c.customer_id = k.customer_id
      JOIN users u ON u.id = x.collector_id
      WHERE x.activity_datetime >= TIMESTAMP '2025-10-01'
        AND x.activity_datetime < TIMESTAMP '2025-10-31'),
p AS (SELECT DISTINCT p.transaction_id, p.payment_date AS d, p.payment_amount
      FROM payment_transactions p
      JOIN finance_accounts f ON f.account_id = p.account_id
      JOIN customers c ON c.customer_id = f.customer_id
      WHERE p.transaction_status = 'completed'
        AND p.payment_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-30'),
ag AS (SELECT d, count(*) AS n, count(*) FILTER (WHERE promise_amount > 0) AS promises,
              sum(promise_amount) AS promised FROM a GROUP BY 1),
pg AS (SELECT d, count(*) AS n, sum(payment_amount) AS collected FROM p GROUP BY 1)
SELECT s.report_date, CAST(COALESCE(ag.n, 0) AS BIGINT) AS total_activities,
       CAST(COALESCE(pg.n, 0) AS BIGINT) AS total_payments,
       CAST(COALESCE(pg.collected, 0) AS DECIMAL(28,2)) AS total_amount_collected,
       CAST(COALESCE(ag.promises, 0) AS BIGINT) AS promises_to_pay,
       CAST(COALESCE(ag.promised, 0) AS DECIMAL(28,2)) AS total_promise_amount
FROM s LEFT JOIN ag ON ag.d = s.report_date LEFT JOIN pg ON pg.d = s.report_date
"""

REFERENCE_SQL.update({
    "worklist_search": WORKLIST_SEARCH_SQL,
    "worklist_page": WORKLIST_PAGE_SQL,
    "accounts_worklist": ACCOUNTS_WORKLIST_SQL,
    "account_detail": ACCOUNT_DETAIL_SQL,
    "daily_summary_history": DAILY_SUMMARY_HISTORY_SQL,
})

DAILY_COLLECTION_REPORT_SQL = f"""
WITH a AS ({_DAY_ACTIVITIES}), p AS ({_DAY_PAYMENTS}),
s AS (SELECT (SELECT count(*) FROM a) AS total_activities,
             (SELECT count(*) FROM p) AS total_payments,
             CAST(COALESCE((SELECT sum(payment_amount) FROM p), 0) AS DECIMAL(28,2)) AS collected,
             (SELECT count(*) FROM a WHERE promise_amount > 0) AS promises_to_pay,
             CAST(COALESCE((SELECT sum(promise_amount) FROM a), 0) AS DECIMAL(28,2)) AS promised)
SELECT DATE '2025-10-30' AS report_date, 'all' AS collector, total_activities, total_payments,
       collected AS total_amount_collected, promises_to_pay, promised AS total_promise_amount,
       {q.sar_text('collected')} AS total_amount_formatted,
       {q.sar_text('promised')} AS total_promise_formatted
FROM s
"""

REFERENCE_SQL["daily_collection_report"] = DAILY_COLLECTION_REPORT_SQL
