"""Checked loads, bulk changes and exports.

Loaders write accepted rows as the new snapshot (``accepted=true``) and rejected
rows, with their reason, to a quarantine next to it (``accepted=false``), and
return the per-row verdicts.
Change jobs take a batch of requested changes and write the next snapshot
to a new location. By default every run writes to a fresh folder under the
shared work folder; pass ``out_dir`` to choose the location.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType)

from arrears.operators import ledger as ledger_ops
from arrears.operators import maintenance as ops
from arrears.plans.params import RANGE_END, RANGE_START
from arrears.sources import SCHEMAS, read_table
from arrears.sources.sinks import (EXPORT_FORMATS, export, in_partitions, keep_rejected, path_exists, read_export,
                                   remove_staging, run_path, write_table)

EXPORT_TYPES = ("transactions", "summary", "comparison")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _with_column(schema: StructType, name: str) -> StructType:
    """A copy of ``schema`` plus a DATE partition column (``add`` would
    change the shared declared schema in place)."""
    return StructType(schema.fields + [StructField(name, DateType())])


def _store_verdicts(checked: DataFrame, columns: list[str], out: str, month: str | None = None) -> DataFrame:
    """Write the checked rows once and return them as stored.

    Accepted rows lie under ``accepted=true``, rejected ones with their reason under
    ``accepted=false``, so the checks and their joins run once and nothing is cached.
    With a ``month`` column each month gets few files; large months are split.
    """
    parts = ["accepted", month] if month else ["accepted"]
    rows = checked.select(*columns, "reason", *parts)
    write_table(rows.hint("rebalance", *parts) if month else rows, out, parts)
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


def _verdict_job(spark: SparkSession, checked: DataFrame, table: str, key_cols: list[str],
                 out_dir: str | None) -> DataFrame:
    stored = _store_verdicts(checked, SCHEMAS[table].fieldNames(), out_dir or run_path(spark, "loads", table))
    return stored.select(*key_cols, "accepted", "reason")


def load_portfolio_snapshot(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Check accounts against customers and branch codes.

    The accepted snapshot is stored and the rest quarantined with reasons.
    """
    checked = ops.check_accounts(_t(spark, data_dir, "finance_accounts"),
                                 _t(spark, data_dir, "customers"),
                                 _t(spark, data_dir, "branches"))
    return _verdict_job(spark, checked, "finance_accounts", ["account_id"], out_dir)


def load_collection_targets(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Check monthly branch targets; store accepted ones as the target table."""
    checked = ops.check_targets(_t(spark, data_dir, "collection_targets"),
                                _t(spark, data_dir, "branches"))
    key = ["branch_id", "target_year", "target_month", "target_amount"]
    return _verdict_job(spark, checked, "collection_targets", key, out_dir).orderBy(
        "branch_id", "target_year", "target_month")


def load_case_register(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Check cases against accounts, customers and users."""
    checked = ops.check_cases(_t(spark, data_dir, "collection_cases"),
                              _t(spark, data_dir, "finance_accounts"),
                              _t(spark, data_dir, "users"))
    return _verdict_job(spark, checked, "collection_cases", ["case_id"], out_dir)


def load_dashboards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check saved dashboards: owner, name, layout JSON and one default per user."""
    checked = ops.check_dashboards(_t(spark, data_dir, "user_dashboards"),
                                   _t(spark, data_dir, "users"))
    return _verdict_job(spark, checked, "user_dashboards", ["id"], out_dir)


def branch_registry_load(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Bulk branch creation: the first valid row per trimmed code is accepted."""
    checked = ops.check_branch_creates(_t(spark, data_dir, "branches"),
                                       _t(spark, data_dir, "users"))
    return _verdict_job(spark, checked, "branches", ["id", "branch_code"], out_dir)


def user_registration_load(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Bulk registration: normalised e-mails, the first account per e-mail."""
    checked = ops.check_registrations(_t(spark, data_dir, "users"))
    return _verdict_job(spark, checked, "users", ["id", "email"], out_dir)


def widget_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk widget creation checked against field rules and dashboards.

    Accepted widgets whose id is new are appended to the widget table at
    ``<out_dir>/accepted`` with trimmed type and title; rejections are kept in
    the quarantine with reasons. The returned verdicts cover this batch only.
    """
    incoming = _t(spark, data_dir, "dashboard_widgets")
    checked = ops.check_widgets(incoming, _t(spark, data_dir, "user_dashboards"))
    out = out_dir or run_path(spark, "loads", "dashboard_widgets")
    columns = SCHEMAS["dashboard_widgets"].fieldNames()
    accepted = checked.filter("accepted").select(*columns).withColumns(
        {c: F.trim(c) for c in ("widget_type", "widget_title")})
    present = spark.read.schema(SCHEMAS["dashboard_widgets"]).parquet(f"{out}/accepted") \
        if path_exists(spark, f"{out}/accepted") else accepted.limit(0)
    ops.absent_rows(present, accepted, "id", "id").filter("accepted").select(*columns) \
        .write.mode("append").parquet(f"{out}/accepted")
    keep_rejected(checked.filter(~F.col("accepted")).select(*columns, "reason"), f"{out}/quarantine")
    return checked.select("id", "accepted", "reason")


def ingest_collection_ledger(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Load the branch ledger: accepted rows by month, the rest quarantined.

    The table lies under ``accepted=true``, the quarantine under ``accepted=false``.
    Writing overwrites the target, so a rerun on the same input gives the
    same table.
    """
    out = out_dir or run_path(spark, "ledger")
    checked = ops.check_ledger_rows(_t(spark, data_dir, "collection_transactions"),
                                    _t(spark, data_dir, "branches"))
    columns = SCHEMAS["collection_transactions"].fieldNames()
    stored = _store_verdicts(checked, columns, out, "load_month")
    return stored.filter("accepted").select(*columns, "load_month")


def merge_payment_feed(spark: SparkSession, feed: DataFrame, accounts: DataFrame,
                       table_path: str) -> DataFrame:
    """Upsert a payment feed into the payments table at ``table_path``.

    The feed is de-duplicated and checked; each batch's rejected rows are
    kept in ``<table_path>_quarantine``. The months that the batch touches, and
    those that hold earlier versions of its payments, are rewritten: their rows
    are merged with the batch (batch rows win by ``transaction_id``) in a staging
    folder and swapped in with dynamic partition overwrite. So a payment whose
    date moves is stored once, and replaying a batch changes nothing.
    """
    columns = SCHEMAS["payment_transactions"].fieldNames()
    schema = _with_column(SCHEMAS["payment_transactions"], "payment_month")
    checked = ops.check_payment_feed(feed, accounts).persist(StorageLevel.MEMORY_AND_DISK)
    batch = checked.filter("accepted").select(*columns, "payment_month")
    keep_rejected(checked.filter(~F.col("accepted")).select(*columns, "reason"),
                  f"{table_path}_quarantine")

    def months_of(rows: DataFrame) -> set:
        return {r[0] for r in rows.select("payment_month").distinct().collect()}

    months, existing = months_of(batch), None
    if path_exists(spark, table_path):
        table = spark.read.schema(schema).parquet(table_path)
        # Only ids and months are read here, to find payments whose date moved.
        months |= months_of(table.select("transaction_id", "payment_month").join(
            batch.select("transaction_id"), "transaction_id", "left_semi"))
        existing = table.filter(in_partitions("payment_month", months)).select(
            *columns, "payment_month")
    staging = run_path(spark, "staging")
    write_table(ops.upsert(existing, batch, "transaction_id"), staging)
    checked.unpersist()
    merged = spark.read.schema(schema).parquet(staging)
    write_table(merged, table_path, ["payment_month"], replace_partitions=True)
    # A month whose last payment moved away has no rows to replace it with.
    for month in months - months_of(merged):
        write_table(merged.limit(0).drop("payment_month"), f"{table_path}/payment_month={month}")
    remove_staging(spark, staging)
    return spark.read.schema(schema).parquet(table_path).select(*columns)


def ingest_payment_feed(spark: SparkSession, data_dir: str,
                        table_path: str | None = None) -> DataFrame:
    """Merge the payment feed into a payments table (a new one by default)."""
    return merge_payment_feed(spark, _t(spark, data_dir, "payment_transactions"),
                              _t(spark, data_dir, "finance_accounts"),
                              table_path or run_path(spark, "payments"))


def report_export(spark: SparkSession, data_dir: str, report_type: str = "transactions",
                  fmt: str = "csv", start: dt.datetime | None = RANGE_START,
                  end: dt.datetime | None = RANGE_END, branch_id: int | None = 3,
                  out_dir: str | None = None) -> DataFrame:
    """Export a ledger report as CSV or JSON lines; return the rows read back.

    CSV files have a header line.

    ``transactions`` are the completed ledger rows; ``summary`` is the
    ledger summary and ``comparison`` the branch ranking. Unknown types
    and formats are rejected before anything is written.
    """
    if report_type not in EXPORT_TYPES:
        raise ValueError(f"report_type must be one of {EXPORT_TYPES}")
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}")
    ledger = _t(spark, data_dir, "collection_transactions")
    if report_type == "transactions":
        df = ledger_ops.transactions_in_range(ledger, start, end, branch_id)
    elif report_type == "summary":
        df = ledger_ops.ledger_summary(ledger, start, end, branch_id)
    else:
        df = ledger_ops.branch_comparison(ledger, _t(spark, data_dir, "branches"),
                                          start or dt.datetime(1900, 1, 1),
                                          end or dt.datetime(9999, 12, 31))
    out = out_dir or run_path(spark, "exports", report_type)
    export(df, out, fmt)
    return read_export(spark, out, fmt, df.schema)


PATCH_FIELDS = {
    "branches": ["branch_code", "branch_name", "region", "city", "manager_id", "is_active"],
    "dashboard_widgets": ["widget_type", "widget_title", "position_x", "position_y", "width",
                          "height", "config", "is_visible"],
    "user_dashboards": ["dashboard_name", "layout_config", "is_default"],
}


def patch_frame(spark: SparkSession, table: str, key_cols: list[str],
                patches: list[dict], ordered: bool = False) -> DataFrame:
    """A batch of partial updates as a frame: key columns, ``fields`` (the
    names each patch sets) and one column per settable field; ``ordered``
    adds ``seq``, the position of each patch in the batch."""
    schema = SCHEMAS[table]
    fields = [f for f in schema.fields if f.name in PATCH_FIELDS[table]]
    keys = [StructField(k, schema[k].dataType if k in schema.fieldNames() else LongType())
            for k in key_cols]
    seq = [StructField("seq", IntegerType())] if ordered else []
    struct = StructType(seq + keys + [StructField("fields", ArrayType(StringType()))] + fields)
    rows = []
    for pos, p in enumerate(patches):
        values = p.get("set", {})
        rows.append(tuple(([pos] if ordered else []) + [p[k] for k in key_cols] + [sorted(values)]
                          + [values.get(f.name) for f in fields]))
    return spark.createDataFrame(rows, struct)


def _snapshot(spark: SparkSession, table: str, snapshot: DataFrame, rejected: DataFrame,
              out_dir: str | None) -> DataFrame:
    out = out_dir or run_path(spark, "snapshots", table)
    write_table(snapshot, f"{out}/snapshot")
    write_table(rejected, f"{out}/rejected")
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out}/snapshot")


def add_users(spark: SparkSession, data_dir: str, new: DataFrame,
              out_dir: str | None = None) -> DataFrame:
    """Register new users in the user table; write the next snapshot and rejections.

    ``new`` has the columns ``id``, ``email``, ``first_name``, ``last_name`` and ``role``.
    """
    snapshot, rejected = ops.add_users(_t(spark, data_dir, "users"), new)
    return _snapshot(spark, "users", snapshot, rejected, out_dir)


def patch_branches(spark: SparkSession, data_dir: str, patches: list[dict],
                   out_dir: str | None = None) -> DataFrame:
    """Apply partial branch updates; write the next snapshot and rejections."""
    branches = _t(spark, data_dir, "branches")
    snapshot, rejected = ops.patch_rows(branches, patch_frame(spark, "branches", ["id"], patches),
                                        "id", count_all=True)
    return _snapshot(spark, "branches", snapshot, rejected, out_dir)


def patch_widgets(spark: SparkSession, data_dir: str, owner: int, patches: list[dict],
                  out_dir: str | None = None) -> DataFrame:
    """Apply one owner's widget updates; write the next snapshot and rejections."""
    frame = patch_frame(spark, "dashboard_widgets", ["dashboard_id", "id"], patches)
    snapshot, rejected = ops.patch_widgets(_t(spark, data_dir, "dashboard_widgets"),
                                           _t(spark, data_dir, "user_dashboards"), frame, owner)
    return _snapshot(spark, "dashboard_widgets", snapshot, rejected, out_dir)


def patch_dashboards(spark: SparkSession, data_dir: str, owner: int, patches: list[dict],
                     out_dir: str | None = None) -> DataFrame:
    """Apply one owner's ordered dashboard updates (default switching included)."""
    frame = patch_frame(spark, "user_dashboards", ["id"], patches, ordered=True)
    snapshot, rejected = ops.set_default(_t(spark, data_dir, "user_dashboards"), frame, owner)
    return _snapshot(spark, "user_dashboards", snapshot, rejected, out_dir)


def soft_delete_branches(spark: SparkSession, data_dir: str, ids: list[int],
                         out_dir: str | None = None) -> DataFrame:
    """Deactivate branches by id; unknown ids are reported as not found."""
    keys = spark.createDataFrame([(i,) for i in ids], StructType([StructField("id", LongType())]))
    snapshot, missing = ops.soft_delete(_t(spark, data_dir, "branches"), keys)
    return _snapshot(spark, "branches", snapshot, missing, out_dir)


def delete_widgets(spark: SparkSession, data_dir: str, owner: int, ids: list[int],
                   out_dir: str | None = None) -> DataFrame:
    """Delete listed widgets on the owner's dashboards; report the rest."""
    widgets = _t(spark, data_dir, "dashboard_widgets")
    owned = _t(spark, data_dir, "user_dashboards").filter(F.col("user_id") == owner) \
        .select(F.col("id").alias("dashboard_id"))
    scope = widgets.join(owned, "dashboard_id", "left_semi").select("id")
    keys = spark.createDataFrame([(i,) for i in ids], StructType([StructField("id", LongType())]))
    snapshot, kept = ops.delete_rows(widgets, keys, "id", scope)
    return _snapshot(spark, "dashboard_widgets", snapshot, kept, out_dir)


def delete_dashboards(spark: SparkSession, data_dir: str, owner: int, ids: list[int],
                      out_dir: str | None = None) -> DataFrame:
    """Delete listed dashboards of the owner; widgets are not touched."""
    boards = _t(spark, data_dir, "user_dashboards")
    scope = boards.filter(F.col("user_id") == owner).select("id")
    keys = spark.createDataFrame([(i,) for i in ids], StructType([StructField("id", LongType())]))
    snapshot, kept = ops.delete_rows(boards, keys, "id", scope)
    return _snapshot(spark, "user_dashboards", snapshot, kept, out_dir)


# Reference SQL (DuckDB, tables registered as views by name) stating the
# verdicts the loaders return.

LOAD_PORTFOLIO_SNAPSHOT_SQL = """
SELECT a.account_id, reason IS NULL AS accepted, reason FROM (
    SELECT a.account_id,
           CASE WHEN a.customer_id NOT IN (SELECT customer_id FROM customers
                                           WHERE customer_id IS NOT NULL)
                     OR a.customer_id IS NULL THEN 'unknown_customer'
                WHEN a.branch_code IS NULL OR a.branch_code NOT IN (
                     SELECT branch_code FROM branches WHERE branch_code IS NOT NULL)
                     THEN 'unknown_branch'
                WHEN a.outstanding_amount IS NULL OR a.account_status IS NULL THEN 'required'
           END AS reason
    FROM finance_accounts a) a
"""

LOAD_CASE_REGISTER_SQL = """
SELECT case_id, reason IS NULL AS accepted, reason FROM (
    SELECT k.case_id,
           CASE WHEN a.account_id IS NULL THEN 'unknown_account'
                WHEN k.customer_id IS DISTINCT FROM a.customer_id THEN 'customer_mismatch'
                WHEN k.case_status IS NULL OR k.case_status NOT IN
                     ('new', 'in_progress', 'resolved', 'closed', 'Active') THEN 'status'
                WHEN k.assigned_collector_id IS NOT NULL AND u.id IS NULL
                     THEN 'unknown_collector'
           END AS reason
    FROM collection_cases k
    LEFT JOIN finance_accounts a ON a.account_id = k.account_id
    LEFT JOIN users u ON u.id = k.assigned_collector_id)
"""

LOAD_DASHBOARDS_SQL = """
SELECT id, reason IS NULL AS accepted, reason FROM (
    SELECT d.id,
           CASE WHEN u.id IS NULL THEN 'unknown_user'
                WHEN d.dashboard_name IS NULL OR trim(d.dashboard_name) = '' THEN 'required'
                WHEN d.layout_config IS NOT NULL AND NOT (CASE WHEN json_valid(d.layout_config)
                     THEN json_type(d.layout_config) = 'OBJECT' ELSE false END) THEN 'layout'
                WHEN d.is_default AND EXISTS (
                     SELECT 1 FROM user_dashboards e
                     WHERE e.user_id = d.user_id AND e.is_default
                       AND (e.created_at < d.created_at
                            OR (e.created_at = d.created_at AND e.id < d.id)))
                     THEN 'extra_default'
           END AS reason
    FROM user_dashboards d LEFT JOIN users u ON u.id = d.user_id)
"""

WIDGET_LOAD_SQL = """
SELECT id, reason IS NULL AS accepted, reason FROM (
    SELECT w.id,
           CASE WHEN COALESCE(trim(w.widget_type), '') = ''
                     OR COALESCE(trim(w.widget_title), '') = '' THEN 'required'
                WHEN w.position_x IS NULL OR w.position_y IS NULL OR w.position_x < 0
                     OR w.position_y < 0 THEN 'position'
                WHEN w.width IS NULL OR w.width NOT BETWEEN 1 AND 12 THEN 'width'
                WHEN w.height IS NULL OR w.height NOT BETWEEN 1 AND 10 THEN 'height'
                WHEN NOT COALESCE(CASE WHEN json_valid(w.config)
                     THEN json_type(w.config) = 'OBJECT' ELSE false END, false) THEN 'config'
                WHEN d.id IS NULL THEN 'unknown_dashboard'
           END AS reason
    FROM dashboard_widgets w LEFT JOIN user_dashboards d ON d.id = w.dashboard_id)
"""

LOAD_COLLECTION_TARGETS_SQL = """
SELECT branch_id, target_year, target_month, target_amount, reason IS NULL AS accepted, reason
FROM (
    SELECT t.*,
           CASE WHEN b.id IS NULL THEN 'unknown_branch'
                WHEN t.target_month NOT BETWEEN 1 AND 12 OR t.target_year < 2020 THEN 'period'
                WHEN t.target_amount IS NULL THEN 'required'
                WHEN count(*) OVER (PARTITION BY t.branch_id, t.target_year, t.target_month) > 1
                     THEN 'duplicate_key'
           END AS reason
    FROM collection_targets t LEFT JOIN branches b ON b.id = t.branch_id)
"""

INGEST_COLLECTION_LEDGER_SQL = """
SELECT DISTINCT t.*, CAST(date_trunc('month', t.transaction_date) AS DATE) AS load_month
FROM collection_transactions t JOIN branches b ON b.id = t.branch_id
WHERE t.transaction_date IS NOT NULL AND t.amount IS NOT NULL
  AND t.status IN ('completed', 'pending', 'failed')
"""

REFERENCE_SQL = {
    "load_portfolio_snapshot": LOAD_PORTFOLIO_SNAPSHOT_SQL,
    "load_case_register": LOAD_CASE_REGISTER_SQL,
    "load_dashboards": LOAD_DASHBOARDS_SQL,
    "widget_load": WIDGET_LOAD_SQL,
    "load_collection_targets": LOAD_COLLECTION_TARGETS_SQL,
    "ingest_collection_ledger": INGEST_COLLECTION_LEDGER_SQL,
}

INGEST_PAYMENT_FEED_SQL = """
SELECT DISTINCT p.* FROM payment_transactions p
JOIN finance_accounts a ON a.account_id = p.account_id
WHERE p.payment_date IS NOT NULL AND p.payment_amount IS NOT NULL
  AND p.transaction_status IN ('completed', 'failed', 'pending', 'reversed')
"""

REPORT_EXPORT_SQL = """
SELECT DISTINCT id, branch_id, customer_id, collector_id, transaction_date, amount, status
FROM collection_transactions
WHERE status = 'completed' AND branch_id = 3
  AND transaction_date BETWEEN TIMESTAMP '2024-04-01 00:00:00'
                           AND TIMESTAMP '2024-06-30 23:59:59.999999'
"""

BRANCH_REGISTRY_LOAD_SQL = """
WITH r AS (
    SELECT b.id, trim(b.branch_code) AS code, trim(b.branch_name) AS name,
           b.manager_id IS NOT NULL AND u.id IS NULL AS bad_manager
    FROM branches b LEFT JOIN users u ON u.id = b.manager_id),
e AS (
    SELECT *, COALESCE(code, '') = '' OR COALESCE(name, '') = '' AS blank,
           min(CASE WHEN COALESCE(code, '') <> '' AND COALESCE(name, '') <> ''
                         AND NOT bad_manager THEN id END) OVER (PARTITION BY code) AS first_ok
    FROM r)
SELECT id, code AS branch_code, reason IS NULL AS accepted, reason FROM (
    SELECT id, code, CASE WHEN blank THEN 'required'
                          WHEN first_ok < id THEN 'duplicate_code'
                          WHEN bad_manager THEN 'unknown_manager' END AS reason
    FROM e)
"""

USER_REGISTRATION_LOAD_SQL = """
WITH r AS (
    SELECT id, lower(trim(email)) AS email, trim(first_name) AS f, trim(last_name) AS l, role
    FROM users),
c AS (
    SELECT *, CASE WHEN NOT COALESCE(regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'),
                                     false) THEN 'invalid_email'
                   WHEN COALESCE(f, '') = '' OR COALESCE(l, '') = '' THEN 'required'
                   WHEN role IS NULL OR role NOT IN ('admin', 'manager', 'collector', 'viewer')
                        THEN 'invalid_role' END AS base_reason
    FROM r),
e AS (SELECT *, min(CASE WHEN base_reason IS NULL THEN id END)
                    OVER (PARTITION BY email) AS first_ok FROM c)
SELECT id, email, reason IS NULL AS accepted, reason FROM (
    SELECT id, email, COALESCE(base_reason,
                               CASE WHEN first_ok < id THEN 'duplicate_email' END) AS reason
    FROM e)
"""

REFERENCE_SQL.update({
    "ingest_payment_feed": INGEST_PAYMENT_FEED_SQL,
    "report_export": REPORT_EXPORT_SQL,
    "branch_registry_load": BRANCH_REGISTRY_LOAD_SQL,
    "user_registration_load": USER_REGISTRATION_LOAD_SQL,
})
