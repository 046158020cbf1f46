"""Dashboard and widget jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import sqltext as q
from arrears.operators import widgets as ops
from arrears.plans.params import RANGE_END, RANGE_START, REPORT_DATE
from arrears.sources import SCHEMAS, read_table
from arrears.sources.sinks import dataset_path, path_exists, run_path, write_table
from arrears.sources.tables import table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def widget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary widget's row of core ledger measures."""
    return ops.widget_summary(_t(spark, data_dir, "collection_transactions"))


def widget_trends(spark: SparkSession, data_dir: str, period: str = "quarterly") -> DataFrame:
    """The trend widget's series; periods other than daily or weekly mean monthly."""
    return ops.widget_trends(_t(spark, data_dir, "collection_transactions"), period)


def widget_branch_comparison(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The branch widget: top active branches by collected amount."""
    return ops.widget_branch_comparison(_t(spark, data_dir, "collection_transactions"),
                                        _t(spark, data_dir, "branches"), limit=limit)


WIDGET_ROWS = ("widget_id bigint, status string, row_no int, period_date date, "
               "branch_code string, total_collected decimal(28,2), transaction_count bigint, bucket int")
WIDGET_BUCKETS = 16  # folders that stored widget rows are dealt out to


def _bucket(widget_id: Column) -> Column:
    return F.pmod(widget_id, F.lit(WIDGET_BUCKETS)).cast("int")


def evaluate_widgets(spark: SparkSession, data_dir: str, user_id: int | None = None,
                     start: dt.datetime | None = None, end: dt.datetime | None = None,
                     branch_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Evaluate every widget on an existing dashboard by its config.

    The rows are stored for the dashboard to read (see :func:`stored_widget`) and returned.
    ``user_id`` limits the widgets, the time range and ``branch_id`` the ledger rows behind
    them. Each such selection has a folder of its own, unless ``out_dir`` names one.
    """
    rows = ops.evaluate_widgets(_t(spark, data_dir, "dashboard_widgets"),
                                _t(spark, data_dir, "user_dashboards"),
                                _t(spark, data_dir, "collection_transactions"),
                                _t(spark, data_dir, "branches"), user_id, start=start, end=end,
                                branch_id=branch_id)
    out = out_dir or widget_folder(spark, data_dir, user_id, start, end, branch_id)
    dealt = rows.withColumn("bucket", _bucket(F.col("widget_id"))).repartition(WIDGET_BUCKETS, "bucket")
    write_table(dealt.sortWithinPartitions("bucket", "widget_id", "row_no"), out, ["bucket"])
    return spark.read.schema(WIDGET_ROWS).parquet(out).select(*rows.columns)


def widget_folder(spark: SparkSession, data_dir: str, user_id: int | None = None, start: dt.datetime | None = None,
                  end: dt.datetime | None = None, branch_id: int | None = None) -> str:
    """Where :func:`evaluate_widgets` stores the rows of a selection."""
    return dataset_path(spark, "widget_data", data_dir, user_id=user_id, start=start, end=end, branch_id=branch_id)


def stored_widget(spark: SparkSession, folder: str, widget_id: int) -> DataFrame:
    """One widget's stored rows in order; only its bucket is read."""
    stored = spark.read.schema(WIDGET_ROWS).parquet(folder)
    return stored.filter((F.col("bucket") == widget_id % WIDGET_BUCKETS) & (F.col("widget_id") == widget_id)).drop(
        "bucket").orderBy("row_no")


def widget_data(spark: SparkSession, data_dir: str, user_id: int = 1,
                start: dt.datetime | None = None, end: dt.datetime | None = None,
                branch_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Widget data entry point: evaluate and store one user's widgets."""
    return evaluate_widgets(spark, data_dir, user_id, start, end, branch_id, out_dir)


def dashboard_catalog(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Saved dashboards with widget counts, of one user if given."""
    return ops.dashboard_catalog(_t(spark, data_dir, "user_dashboards"),
                                 _t(spark, data_dir, "dashboard_widgets"), user_id)


def dashboard_contents(spark: SparkSession, data_dir: str, user_id: int | None = None,
                       dashboard_id: int | None = None) -> DataFrame:
    """Each dashboard with its widgets in layout order; one user's or one dashboard if given."""
    return ops.dashboard_contents(_t(spark, data_dir, "user_dashboards"),
                                  _t(spark, data_dir, "dashboard_widgets"), user_id, dashboard_id)


def starter_dashboards(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       created_at: dt.datetime = dt.datetime.combine(REPORT_DATE, dt.time())) -> DataFrame:
    """Give every active user without a dashboard a first one; returns its widgets.

    The dashboards and widgets, old and new, are kept as tables in ``out_dir`` (default: a
    fresh folder). Where it holds them already they are added to, so a second run adds
    nothing. Widgets are added first: a run that stops in between is made good by the next.
    """
    out = out_dir or run_path(spark, "starter_dashboards")
    tables = {name: table_path(out, name) for name in ("dashboard_widgets", "user_dashboards")}
    for name, path in tables.items():
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_table(_t(spark, data_dir, name), path)
    widgets, boards = (spark.read.schema(SCHEMAS[name]).parquet(path) for name, path in tables.items())
    added = run_path(spark, "starter_widgets")
    new = ops.starter_dashboards(_t(spark, data_dir, "users"), boards, widgets)
    write_table(new, added)
    new = spark.read.schema(new.schema).parquet(added)
    new.select(F.col("widget_id").alias("id"), "dashboard_id", *ops.STARTER_FIELDS, F.lit(True).alias("is_visible")) \
        .select(widgets.columns).write.mode("append").parquet(tables["dashboard_widgets"])
    new.select(F.col("dashboard_id").alias("id"), "user_id").distinct().select(
        "id", "user_id", F.lit("My Dashboard").alias("dashboard_name"), F.lit("{}").alias("layout_config"),
        F.lit(True).alias("is_default"), F.lit(created_at).cast("timestamp_ntz").alias("created_at")) \
        .write.mode("append").parquet(tables["user_dashboards"])
    return new


def user_dashboard_view(spark: SparkSession, data_dir: str, user_id: int = 1,
                        start: dt.datetime | None = RANGE_START, end: dt.datetime | None = RANGE_END,
                        branch_id: int | None = 3) -> DataFrame:
    """One user's dashboards as they open them, for a time range and a branch."""
    return ops.user_dashboard_view(_t(spark, data_dir, "dashboard_widgets"),
                                   _t(spark, data_dir, "user_dashboards"),
                                   _t(spark, data_dir, "collection_transactions"),
                                   _t(spark, data_dir, "branches"), user_id, start, end, branch_id)


# Reference SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return with their default parameters.

WIDGET_SUMMARY_SQL = f"""
SELECT count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected,
       {q.money_mean('amount')} AS avg_transaction,
       count(DISTINCT customer_id) AS unique_customers
FROM collection_transactions WHERE status = 'completed'
"""

WIDGET_TRENDS_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS period_date,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected, count(*) AS transaction_count
FROM collection_transactions WHERE status = 'completed' GROUP BY 1
"""

WIDGET_BRANCH_COMPARISON_SQL = """
WITH f AS (SELECT branch_id, sum(amount) AS total, count(*) AS n
           FROM collection_transactions WHERE status = 'completed' GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY f.total DESC NULLS LAST, b.id) AS INTEGER)
                 AS position,
             b.id AS branch_id, b.branch_name, b.branch_code,
             CAST(f.total AS DECIMAL(28,2)) AS total_collected,
             CAST(COALESCE(f.n, 0) AS BIGINT) AS transaction_count
      FROM branches b LEFT JOIN f ON f.branch_id = b.id WHERE b.is_active)
SELECT * FROM r WHERE position <= 10
"""

DASHBOARD_CATALOG_SQL = """
SELECT d.id, d.user_id, d.dashboard_name, d.is_default, d.created_at,
       (SELECT count(*) FROM dashboard_widgets w WHERE w.dashboard_id = d.id) AS widget_count
FROM user_dashboards d
"""

DASHBOARD_CONTENTS_SQL = """
SELECT d.id AS dashboard_id,
       CAST(CASE WHEN w.id IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY d.id
            ORDER BY w.position_y NULLS LAST, w.position_x NULLS LAST, w.id) END AS INTEGER)
           AS widget_seq,
       w.id AS widget_id, w.widget_type, w.widget_title, w.position_x, w.position_y
FROM user_dashboards d LEFT JOIN dashboard_widgets w ON w.dashboard_id = d.id
"""

REFERENCE_SQL = {
    "widget_summary": WIDGET_SUMMARY_SQL,
    "widget_trends": WIDGET_TRENDS_SQL,
    "widget_branch_comparison": WIDGET_BRANCH_COMPARISON_SQL,
    "dashboard_catalog": DASHBOARD_CATALOG_SQL,
    "dashboard_contents": DASHBOARD_CONTENTS_SQL,
}

_WIDGET_CONFIG = """
    SELECT widget_id, is_object, CASE WHEN is_object THEN raw END AS config FROM (
        SELECT w.id AS widget_id, w.config AS raw,
               COALESCE(CASE WHEN json_valid(w.config) THEN json_type(w.config) = 'OBJECT'
                        END, false) AS is_object
        FROM dashboard_widgets w WHERE w.dashboard_id IN (SELECT id FROM user_dashboards))"""

EVALUATE_WIDGETS_SQL = f"""
WITH c AS ({_WIDGET_CONFIG}),
v AS (
    SELECT widget_id, json_extract_string(config, '$.dataSource') AS source,
           CASE WHEN json_extract_string(config, '$.period') IN ('daily', 'weekly', 'monthly')
                THEN json_extract_string(config, '$.period') ELSE 'monthly' END AS period,
           list_contains(json_keys(config), 'limit') AS has_limit,
           json_type(config, '$.limit') AS limit_type,
           json_extract_string(config, '$.limit') AS limit_text
    FROM c WHERE COALESCE(is_object, false)),
l AS (
    SELECT *, CASE WHEN NOT COALESCE(has_limit, false) THEN 10
                   WHEN limit_type = 'NULL' THEN NULL
                   WHEN regexp_full_match(limit_text, '[0-9]+') THEN CAST(limit_text AS BIGINT)
                   ELSE 10 END AS lim
    FROM v),
t AS (SELECT * FROM collection_transactions WHERE status = 'completed'),
summary AS (SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS n FROM t),
trend AS (
    SELECT 'daily' AS period, CAST(transaction_date AS DATE) AS period_date,
           sum(amount) AS total, count(*) AS n FROM t GROUP BY 1, 2
    UNION ALL
    SELECT 'weekly', CAST(date_trunc('week', transaction_date) AS DATE), sum(amount), count(*)
    FROM t GROUP BY 1, 2
    UNION ALL
    SELECT 'monthly', CAST(date_trunc('month', transaction_date) AS DATE), sum(amount), count(*)
    FROM t GROUP BY 1, 2),
trend_rows AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY period_date) AS row_no FROM trend),
ranked AS (
    SELECT b.branch_code, f.total, COALESCE(f.n, 0) AS n,
           row_number() OVER (ORDER BY f.total DESC NULLS LAST, b.id) AS row_no
    FROM branches b
    LEFT JOIN (SELECT branch_id, sum(amount) AS total, count(*) AS n FROM t GROUP BY 1) f
           ON f.branch_id = b.id
    WHERE b.is_active)
SELECT widget_id, 'invalid_config' AS status, 0 AS row_no, CAST(NULL AS DATE) AS period_date,
       CAST(NULL AS VARCHAR) AS branch_code, CAST(NULL AS DECIMAL(28,2)) AS total_collected,
       CAST(NULL AS BIGINT) AS transaction_count
FROM c WHERE NOT COALESCE(is_object, false)
UNION ALL
SELECT widget_id, 'not_implemented', 0, NULL, NULL, NULL, NULL FROM l
WHERE source IS NULL OR source NOT IN ('summary', 'performance_trends', 'branch_comparison')
UNION ALL
SELECT l.widget_id, 'ok', 1, NULL, NULL, s.total, s.n FROM l, summary s
WHERE l.source = 'summary'
UNION ALL
SELECT l.widget_id, 'ok', CAST(r.row_no AS INTEGER), r.period_date, NULL,
       CAST(r.total AS DECIMAL(28,2)), r.n
FROM l JOIN trend_rows r ON r.period = l.period WHERE l.source = 'performance_trends'
UNION ALL
SELECT l.widget_id, 'ok', CAST(r.row_no AS INTEGER), NULL, r.branch_code,
       CAST(r.total AS DECIMAL(28,2)), r.n
FROM l JOIN ranked r ON l.lim IS NULL OR r.row_no <= l.lim
WHERE l.source = 'branch_comparison'
"""

REFERENCE_SQL["evaluate_widgets"] = EVALUATE_WIDGETS_SQL

WIDGET_DATA_SQL = EVALUATE_WIDGETS_SQL.replace(
    "(SELECT id FROM user_dashboards)", "(SELECT id FROM user_dashboards WHERE user_id = 1)")

REFERENCE_SQL["widget_data"] = WIDGET_DATA_SQL
