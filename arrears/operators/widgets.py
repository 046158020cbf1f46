"""Saved dashboards and the data behind their widgets.

A widget's JSON ``config`` names its ``dataSource``: ``summary``,
``performance_trends`` (with ``period``) or ``branch_comparison`` (with
``limit``). ``evaluate_widgets`` computes each source once for all widgets
and joins the widgets to the rows they ask for, returning long rows keyed
by widget; it never loops over widgets on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from arrears.functions.dates import period_start
from arrears.functions.text import is_json_object
from arrears.operators.ledger import completed_rows, core_measures

DEFAULT_BRANCH_LIMIT = 10
# Stands for limits too long for a number; no source has as many rows.
MOST_ROWS = 2**31 - 1
TREND_PERIODS = ("daily", "weekly", "monthly")


def _range(start: dt.datetime | None,
           end: dt.datetime | None) -> tuple[dt.datetime | None, dt.datetime | None]:
    """A date range applies only when both ends are given."""
    return (start, end) if start is not None and end is not None else (None, None)


def widget_summary(ledger: DataFrame, start: dt.datetime | None = None,
                   end: dt.datetime | None = None, branch_id: int | None = None) -> DataFrame:
    """One row of core measures over completed rows (range only if both
    ends are given)."""
    start, end = _range(start, end)
    return completed_rows(ledger, start, end, branch_id).agg(*core_measures("total_transactions"))


def widget_trends(ledger: DataFrame, period: str | None = "monthly",
                  start: dt.datetime | None = None, end: dt.datetime | None = None,
                  branch_id: int | None = None) -> DataFrame:
    """Total and count per period start; an unknown period means monthly."""
    period = period if period in TREND_PERIODS else "monthly"
    start, end = _range(start, end)
    return (completed_rows(ledger, start, end, branch_id)
            .groupBy(period_start("transaction_date", period).alias("period_date"))
            .agg(F.sum("amount").alias("total_collected"),
                 F.count(F.lit(1)).alias("transaction_count"))
            .orderBy("period_date"))


def ranked_active_branches(ledger: DataFrame, branches: DataFrame,
                           start: dt.datetime | None = None,
                           end: dt.datetime | None = None) -> DataFrame:
    """Every active branch with its total and count, numbered by total
    descending (idle branches last), ties by lower id. One row per branch,
    so the numbering window is small."""
    start, end = _range(start, end)
    facts = completed_rows(ledger, start, end).groupBy("branch_id").agg(
        F.sum("amount").alias("total_collected"), F.count(F.lit(1)).alias("transaction_count"))
    active = branches.filter(F.col("is_active")).select(
        F.col("id").alias("branch_id"), "branch_name", "branch_code")
    order = [F.col("total_collected").desc_nulls_last(), F.col("branch_id")]
    return (active.join(facts, "branch_id", "left")
            .select("branch_id", "branch_name", "branch_code", "total_collected",
                    F.coalesce("transaction_count", F.lit(0)).cast(LongType())
                    .alias("transaction_count"))
            .withColumn("position", F.row_number().over(Window.orderBy(*order))
                        .cast(IntegerType())))


def widget_branch_comparison(ledger: DataFrame, branches: DataFrame,
                             start: dt.datetime | None = None, end: dt.datetime | None = None,
                             limit: int | None = DEFAULT_BRANCH_LIMIT) -> DataFrame:
    """The top active branches by total; idle ones sort last."""
    ranked = ranked_active_branches(ledger, branches, start, end)
    if limit is not None:
        ranked = ranked.filter(F.col("position") <= limit)
    return ranked.select("position", "branch_id", "branch_name", "branch_code",
                         "total_collected", "transaction_count").orderBy("position")


def widget_settings(widgets: DataFrame) -> DataFrame:
    """Parse each widget's config into the fields evaluation needs.

    ``json_object_keys`` tells a JSON ``null`` limit apart from a missing one. The limit is the number (or digits-only text) given, NULL
    for JSON null (no limit), and the default when absent or unusable.
    """
    keys = F.json_object_keys("config")
    raw_limit = F.get_json_object("config", "$.limit")
    has_limit = F.array_contains(keys, F.lit("limit"))
    digits = raw_limit.rlike("^[0-9]+$")
    limit = (F.when(~F.coalesce(has_limit, F.lit(False)), F.lit(DEFAULT_BRANCH_LIMIT))
             .when(raw_limit.isNull(), F.lit(None))
             .when(digits, F.coalesce(raw_limit.try_cast("bigint"), F.lit(MOST_ROWS)))
             .otherwise(F.lit(DEFAULT_BRANCH_LIMIT)))
    period = F.get_json_object("config", "$.period")
    return widgets.select(
        F.col("id").alias("widget_id"),
        is_json_object(F.col("config")).alias("is_object"),
        F.get_json_object("config", "$.dataSource").alias("source"),
        F.when(period.isin(*TREND_PERIODS), period).otherwise(F.lit("monthly")).alias("period"),
        limit.alias("limit"))


def _status_rows(settings: DataFrame, status: str) -> DataFrame:
    return settings.select(
        "widget_id", F.lit(status).alias("status"), F.lit(0).cast(IntegerType()).alias("row_no"),
        F.lit(None).cast(DateType()).alias("period_date"),
        F.lit(None).cast(StringType()).alias("branch_code"),
        F.lit(None).cast(DecimalType(28, 2)).alias("total_collected"),
        F.lit(None).cast(LongType()).alias("transaction_count"))


def ledger_day_totals(ledger: DataFrame, start: dt.datetime | None = None,
                      end: dt.datetime | None = None) -> DataFrame:
    """Completed ledger rows summed per branch and day: the one aggregate
    every widget source is derived from."""
    start, end = _range(start, end)
    return (completed_rows(ledger, start, end)
            .groupBy("branch_id", F.to_date("transaction_date").alias("day"))
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")))


def _rolled_up(days: DataFrame, *keys) -> DataFrame:
    grouped = days.groupBy(*keys) if keys else days
    return grouped.agg(F.sum("total").cast(DecimalType(28, 2)).alias("total_collected"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast(LongType())
                       .alias("transaction_count"))


def evaluate_widgets(widgets: DataFrame, dashboards: DataFrame, ledger: DataFrame,
                     branches: DataFrame, user_id: int | None = None,
                     widget_ids: list[int] | None = None, start: dt.datetime | None = None,
                     end: dt.datetime | None = None, branch_id: int | None = None,
                     day_totals: DataFrame | None = None) -> DataFrame:
    """Evaluate every widget on an existing (optionally the user's) dashboard.

    Rows: ``widget_id``, ``status`` (``ok``, ``invalid_config`` or
    ``not_implemented``), ``row_no`` (1.. in result order, 0 on status
    rows) and the source's ``period_date``, ``branch_code``,
    ``total_collected`` and ``transaction_count`` where it has them.

    The ledger is scanned and aggregated once, per branch and day; the
    summary, the three trend series and the branch ranking are roll-ups of
    that aggregate, whose shuffle Spark reuses for all of them. ``branch_id``
    restricts the summary and trends, never the branch ranking.

    ``day_totals`` may supply that aggregate ready-made, such as the table
    the branch daily-collections stream maintains (``branch_id``,
    ``transaction_day``, ``transaction_count``, ``total_collected``), so
    dashboards never rescan the ledger; it covers whole days, so it cannot
    be combined with a time range.
    """
    owned = dashboards if user_id is None else dashboards.filter(F.col("user_id") == user_id)
    rows = widgets.join(owned.select(F.col("id").alias("dashboard_id")), "dashboard_id",
                        "left_semi")
    if widget_ids is not None:
        rows = rows.filter(F.col("id").isin(widget_ids))
    settings = widget_settings(rows)
    valid = settings.filter(F.col("is_object"))
    invalid = _status_rows(settings.filter(~F.col("is_object")), "invalid_config")
    unknown = _status_rows(valid.filter(~F.coalesce(
        F.col("source").isin("summary", "performance_trends", "branch_comparison"),
        F.lit(False))), "not_implemented")

    if day_totals is None:
        days = ledger_day_totals(ledger, start, end)
    elif start is not None or end is not None:
        raise ValueError("precomputed day totals cover whole days; pass no time range")
    else:
        days = day_totals.select("branch_id", F.col("transaction_day").alias("day"),
                                 F.col("total_collected").alias("total"),
                                 F.col("transaction_count").alias("n"))
    scoped = days if branch_id is None else days.filter(F.col("branch_id") == branch_id)

    # Each source is a handful of rows (one per period or active branch, not
    # per ledger row): it becomes one scalar-subquery value, a sorted array,
    # and every widget takes its part with posexplode. No join pairs widgets
    # with source rows, so the plan holds no nested-loop or cartesian join.
    def as_array(df: DataFrame, *fields: str) -> Column:
        return df.select(F.array_sort(F.collect_list(F.struct(*fields)))).scalar()

    summary = _rolled_up(scoped).select(
        F.struct("total_collected", "transaction_count")).scalar()
    summary_rows = valid.filter(F.col("source") == "summary").select(
        "widget_id", F.lit("ok").alias("status"), F.lit(1).cast(IntegerType()).alias("row_no"),
        F.lit(None).cast(DateType()).alias("period_date"),
        F.lit(None).cast(StringType()).alias("branch_code"),
        summary.getField("total_collected").alias("total_collected"),
        summary.getField("transaction_count").alias("transaction_count"))

    series = {period: as_array(_rolled_up(scoped, period_start("day", period)
                                          .alias("period_date")),
                               "period_date", "total_collected", "transaction_count")
              for period in TREND_PERIODS}
    chosen = F.when(F.col("period") == "daily", series["daily"]) \
        .when(F.col("period") == "weekly", series["weekly"]).otherwise(series["monthly"])
    trend_rows = (valid.filter(F.col("source") == "performance_trends")
                  .select("widget_id", F.posexplode(chosen).alias("pos", "item"))
                  .select("widget_id", F.lit("ok").alias("status"),
                          (F.col("pos") + 1).cast(IntegerType()).alias("row_no"),
                          F.col("item.period_date").alias("period_date"),
                          F.lit(None).cast(StringType()).alias("branch_code"),
                          F.col("item.total_collected").alias("total_collected"),
                          F.col("item.transaction_count").alias("transaction_count")))

    active = branches.filter(F.col("is_active")).select(F.col("id").alias("branch_id"),
                                                        "branch_code")
    order = [F.col("total_collected").desc_nulls_last(), F.col("branch_id")]
    ranked = as_array(
        active.join(_rolled_up(days, "branch_id"), "branch_id", "left")
        .select(F.row_number().over(Window.orderBy(*order)).cast(IntegerType()).alias("row_no"),
                "branch_code", "total_collected",
                F.coalesce("transaction_count", F.lit(0)).cast(LongType())
                .alias("transaction_count")),
        "row_no", "branch_code", "total_collected", "transaction_count")
    kept = F.when(F.col("limit").isNull(), ranked).otherwise(
        F.slice(ranked, F.lit(1), F.least(F.greatest(F.col("limit"), F.lit(0)), F.size(ranked))
                .cast(IntegerType())))
    branch_rows = (valid.filter(F.col("source") == "branch_comparison")
                   .select("widget_id", F.explode(kept).alias("item"))
                   .select("widget_id", F.lit("ok").alias("status"),
                           F.col("item.row_no").alias("row_no"),
                           F.lit(None).cast(DateType()).alias("period_date"),
                           F.col("item.branch_code").alias("branch_code"),
                           F.col("item.total_collected").alias("total_collected"),
                           F.col("item.transaction_count").alias("transaction_count")))
    return (invalid.unionByName(unknown).unionByName(summary_rows).unionByName(trend_rows)
            .unionByName(branch_rows))


def dashboard_catalog(dashboards: DataFrame, widgets: DataFrame,
                      user_id: int | None = None) -> DataFrame:
    """Dashboards with their widget counts (0 included), default first, then
    newest, then by id."""
    rows = dashboards if user_id is None else dashboards.filter(F.col("user_id") == user_id)
    counts = widgets.groupBy(F.col("dashboard_id").alias("id")).agg(
        F.count(F.lit(1)).alias("widget_count"))
    return (rows.join(counts, "id", "left")
            .select("id", "user_id", "dashboard_name", "is_default", "created_at",
                    F.coalesce("widget_count", F.lit(0)).cast(LongType()).alias("widget_count"))
            .orderBy(F.col("is_default").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
                     "id"))


def dashboard_contents(dashboards: DataFrame, widgets: DataFrame, user_id: int | None = None,
                       dashboard_id: int | None = None) -> DataFrame:
    """Each dashboard with its widgets in layout order (row, then column,
    then id; NULL positions last). A dashboard without widgets gives one
    row with ``widget_seq`` 0; widgets of missing dashboards are left out."""
    rows = dashboards
    if user_id is not None:
        rows = rows.filter(F.col("user_id") == user_id)
    if dashboard_id is not None:
        rows = rows.filter(F.col("id") == dashboard_id)
    boards = rows.select(F.col("id").alias("dashboard_id"))
    items = widgets.select("dashboard_id", F.col("id").alias("widget_id"), "widget_type",
                           "widget_title", "position_x", "position_y")
    order = Window.partitionBy("dashboard_id").orderBy(
        F.col("position_y").asc_nulls_last(), F.col("position_x").asc_nulls_last(),
        F.col("widget_id"))
    joined = boards.join(items, "dashboard_id", "left")
    seq = F.when(F.col("widget_id").isNull(), F.lit(0)).otherwise(F.row_number().over(order))
    return joined.select("dashboard_id", seq.cast(IntegerType()).alias("widget_seq"),
                         "widget_id", "widget_type", "widget_title", "position_x", "position_y")


DATA_ROWS = ("array<struct<row_no:int,period_date:date,branch_code:string,"
             "total_collected:decimal(28,2),transaction_count:bigint>>")


def user_dashboard_view(widgets: DataFrame, dashboards: DataFrame, ledger: DataFrame,
                        branches: DataFrame, user_id: int, start: dt.datetime | None = None,
                        end: dt.datetime | None = None, branch_id: int | None = None) -> DataFrame:
    """One user's dashboards: every widget in layout order with its data rows as an array.

    The range and branch apply as in :func:`evaluate_widgets`. ``data`` is empty for
    widgets that can't be evaluated or have no rows; a list holds one entry per period or
    branch, so its length doesn't depend on the number of ledger rows. Dashboards without
    widgets keep one row with NULL status.
    """
    item = F.struct("row_no", "period_date", "branch_code", "total_collected", "transaction_count")
    results = (evaluate_widgets(widgets, dashboards, ledger, branches, user_id, start=start, end=end,
                                branch_id=branch_id)
               .groupBy("widget_id")
               .agg(F.first("status").alias("status"),
                    F.array_sort(F.collect_list(F.when(F.col("status") == "ok", item))).alias("data")))
    names = dashboards.select(F.col("id").alias("dashboard_id"), "dashboard_name")
    # An evaluated widget without result rows is still fine.
    status = F.when(F.col("widget_id").isNotNull(), F.coalesce("status", F.lit("ok")))
    return (dashboard_contents(dashboards, widgets, user_id).join(names, "dashboard_id")
            .join(results, "widget_id", "left")
            .select("dashboard_id", "dashboard_name", "widget_seq", "widget_id", "widget_title",
                    status.alias("status"), F.coalesce("data", F.array().cast(DATA_ROWS)).alias("data")))


# The widgets of a new user's first dashboard: type, title, column, row, width, height, settings.
STARTER_WIDGETS = [
    ("summary_card", "Total Collections", 0, 0, 3, 2, '{"metric":"total_collected","period":"month"}'),
    ("summary_card", "Transaction Count", 3, 0, 3, 2, '{"metric":"transaction_count","period":"month"}'),
    ("summary_card", "Average Transaction", 6, 0, 3, 2, '{"metric":"avg_transaction","period":"month"}'),
    ("summary_card", "Unique Customers", 9, 0, 3, 2, '{"metric":"unique_customers","period":"month"}'),
    ("line_chart", "Collection Trends", 0, 2, 6, 4,
     '{"chartType":"line","dataSource":"performance_trends","period":"daily","metric":"total_collected"}'),
    ("bar_chart", "Branch Comparison", 6, 2, 6, 4,
     '{"chartType":"bar","dataSource":"branch_comparison","metric":"total_collected","limit":10}'),
]
STARTER_FIELDS = ("widget_type", "widget_title", "position_x", "position_y", "width", "height", "config")


def starter_dashboards(users: DataFrame, dashboards: DataFrame, widgets: DataFrame) -> DataFrame:
    """The widgets of a first dashboard for every active user without one.

    New ids lie above all present ones, at the distance of the user's id from the
    smallest, so they are unique without numbering all users in one task.
    """
    owners = dashboards.select(F.col("user_id").alias("id"))
    new = (users.filter(F.col("is_active") & F.col("id").isNotNull()).select("id").distinct()
           .join(owners, "id", "left_anti"))
    highest = F.greatest(dashboards.agg(F.max("id")).scalar(), widgets.agg(F.max("dashboard_id")).scalar(), F.lit(0))
    place = F.col("id") - users.agg(F.min("id")).scalar()
    widget = F.array(*(F.struct(*(F.lit(v).alias(name) for name, v in zip(STARTER_FIELDS, row)))
                       for row in STARTER_WIDGETS))
    last_widget = F.coalesce(widgets.agg(F.max("id")).scalar(), F.lit(0))
    return (new.select("id", place.alias("place"), F.posexplode(widget).alias("seq", "widget"))
            .select(F.col("id").alias("user_id"), (highest + F.col("place") + 1).alias("dashboard_id"),
                    (last_widget + F.col("place") * len(STARTER_WIDGETS) + F.col("seq") + 1).alias("widget_id"),
                    "widget.*"))
