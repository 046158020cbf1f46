"""Branch collection ledger reports (``collection_transactions``).

Only ledger rows with status ``completed`` count. The core measures are
row count, summed amount, mean amount (half-up to six places) and distinct
paying customers. Facts are always aggregated before they meet a
dimension table, so joins see one row per branch, user or month, and the
hot head-office branch is combined map-side instead of shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from arrears.functions import mean_half_up, percent_half_up, ratio_half_up, ts_literal
from arrears.functions.dates import period_start
from arrears.functions.text import joined_name
from arrears.sources.tables import drop_copies

COMPLETED = "completed"
MONEY_SUM = DecimalType(28, 2)
FIRST_LEDGER_YEAR = 2020


def zero_money() -> Column:
    """A DECIMAL(28,2) zero, the type of a summed money column."""
    return F.lit(0).cast(MONEY_SUM)


def completed_rows(ledger: DataFrame, start: dt.datetime | None = None,
                   end: dt.datetime | None = None, branch_id: int | None = None) -> DataFrame:
    """Completed ledger rows, optionally within an inclusive time range and
    for one branch. Every predicate is a plain comparison on a stored
    column, so it is pushed into the Parquet scan."""
    rows = ledger.filter(F.col("status") == COMPLETED)
    if start is not None:
        rows = rows.filter(F.col("transaction_date") >= ts_literal(start))
    if end is not None:
        rows = rows.filter(F.col("transaction_date") <= ts_literal(end))
    if branch_id is not None:
        rows = rows.filter(F.col("branch_id") == F.lit(branch_id))
    return rows


def year_range(rows: DataFrame, year: int) -> DataFrame:
    """Rows of one calendar year, written as a range so it reaches the scan."""
    return rows.filter((F.col("transaction_date") >= ts_literal(dt.date(year, 1, 1)))
                       & (F.col("transaction_date") < ts_literal(dt.date(year + 1, 1, 1))))


def core_measures(count_name: str = "transaction_count") -> list[Column]:
    """Row count, total, half-up mean of non-NULL amounts, distinct customers."""
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum("amount").alias("total_collected"),
        mean_half_up(F.sum("amount"), F.count("amount")).alias("avg_transaction"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


def _branch_names(branches: DataFrame) -> DataFrame:
    return branches.select(F.col("id").alias("branch_id"), "branch_name", "branch_code")


def _distinct_targets(targets: DataFrame) -> DataFrame:
    """One row per branch, month and distinct target amount (NULL as 0)."""
    return targets.select(
        "branch_id", F.col("target_year").alias("year"), F.col("target_month").alias("month"),
        F.coalesce(F.col("target_amount"), F.lit(0).cast(DecimalType(18, 2)))
        .alias("target_amount"),
    ).distinct()


def monthly_collections(ledger: DataFrame, branches: DataFrame, targets: DataFrame,
                        year: int | None = None, branch_id: int | None = None) -> DataFrame:
    """Per year, month and branch: core measures against the month's target.

    Without ``year`` it covers every year from 2020 on in one pass. A month
    without completed rows has no row; several target rows for one month
    give one row per distinct amount.
    """
    rows = completed_rows(ledger, branch_id=branch_id)
    rows = year_range(rows, year) if year is not None else rows.filter(
        F.col("transaction_date") >= ts_literal(dt.date(FIRST_LEDGER_YEAR, 1, 1)))
    facts = (rows.groupBy("branch_id",
                          F.year("transaction_date").alias("year"),
                          F.month("transaction_date").alias("month"))
             .agg(*core_measures()))
    facts = facts.join(_branch_names(branches), "branch_id", "inner")
    joined = facts.join(_distinct_targets(targets), ["branch_id", "year", "month"], "left")
    target = F.coalesce(F.col("target_amount"), F.lit(0).cast(DecimalType(18, 2)))
    achievement = F.when(target > 0, percent_half_up(F.col("total_collected"), target)) \
        .otherwise(F.lit(0).cast(DecimalType(20, 2)))
    return joined.select(
        F.col("year").cast(IntegerType()), F.col("month").cast(IntegerType()), "branch_id",
        "branch_name", "branch_code", "transaction_count", "total_collected", "avg_transaction",
        "unique_customers", target.alias("target_amount"),
        achievement.alias("achievement_percentage"))


def monthly_comparison(ledger: DataFrame, branches: DataFrame, targets: DataFrame, year: int,
                       branch_id: int | None = None) -> DataFrame:
    """One year's monthly collections per branch against target, ordered by
    month and branch name."""
    if year < FIRST_LEDGER_YEAR:
        raise ValueError(f"year must be {FIRST_LEDGER_YEAR} or later")
    return (monthly_collections(ledger, branches, targets, year, branch_id)
            .drop("year")
            .orderBy("month", "branch_name", "branch_id", "target_amount"))


def monthly_comparison_history(ledger: DataFrame, branches: DataFrame,
                               targets: DataFrame) -> DataFrame:
    """Monthly collections against target for every branch and year from 2020."""
    return (monthly_collections(ledger, branches, targets)
            .select("year", "month", "branch_id", "transaction_count", "total_collected",
                    "avg_transaction", "unique_customers", "target_amount",
                    "achievement_percentage"))


def quarterly_comparison(ledger: DataFrame, branches: DataFrame, year: int,
                         branch_id: int | None = None) -> DataFrame:
    """Per quarter and branch: core measures plus the first and last
    transaction time of the quarter's rows."""
    if year < FIRST_LEDGER_YEAR:
        raise ValueError(f"year must be {FIRST_LEDGER_YEAR} or later")
    rows = year_range(completed_rows(ledger, branch_id=branch_id), year)
    facts = (rows.groupBy("branch_id", F.quarter("transaction_date").alias("quarter"))
             .agg(*core_measures(), F.min("transaction_date").alias("quarter_start"),
                  F.max("transaction_date").alias("quarter_end")))
    return (facts.join(_branch_names(branches), "branch_id", "inner")
            .select(F.col("quarter").cast(IntegerType()), "branch_id", "branch_name",
                    "branch_code", "transaction_count", "total_collected", "avg_transaction",
                    "unique_customers", "quarter_start", "quarter_end")
            .orderBy("quarter", "branch_name", "branch_id"))


def branch_comparison(ledger: DataFrame, branches: DataFrame, start: dt.datetime,
                      end: dt.datetime, region: str | None = None,
                      legacy_figures: bool = False) -> DataFrame:
    """Rank active branches by collections in a range, idle ones included.

    Idle branches get zero counts and NULL money and rank last;
    ``legacy_figures`` ranks them first, as the legacy reports did. The
    ranking window is unpartitioned but runs over one row per branch.
    """
    facts = (completed_rows(ledger, start, end)
             .groupBy("branch_id")
             .agg(*core_measures(),
                  F.count_distinct(F.to_date("transaction_date")).alias("active_days")))
    active = branches.filter(F.col("is_active"))
    if region is not None:
        active = active.filter(F.col("region") == F.lit(region))
    joined = active.select(F.col("id").alias("branch_id"), "branch_name", "branch_code",
                           "region", "city").join(facts, "branch_id", "left")
    total = F.col("total_collected")
    order = total.desc_nulls_first() if legacy_figures else total.desc_nulls_last()
    rank = F.rank().over(Window.orderBy(order))
    return (joined.select(
        "branch_id", "branch_name", "branch_code", "region", "city",
        F.coalesce("transaction_count", F.lit(0)).cast(LongType()).alias("transaction_count"),
        "total_collected", "avg_transaction",
        F.coalesce("unique_customers", F.lit(0)).cast(LongType()).alias("unique_customers"),
        F.coalesce("active_days", F.lit(0)).cast(LongType()).alias("active_days"),
        rank.cast(IntegerType()).alias("collection_rank"),
        ratio_half_up(total, F.col("active_days"), 2, precision=28).alias("daily_average"))
        .orderBy(total.desc_nulls_last(), F.col("branch_id")))


def performance_trends(ledger: DataFrame, period: str, start: dt.datetime, end: dt.datetime,
                       branch_id: int | None = None) -> DataFrame:
    """Core measures per day, Monday-started week or month; no gap filling."""
    if period not in ("daily", "weekly", "monthly"):
        raise ValueError("period must be daily, weekly or monthly")
    return (completed_rows(ledger, start, end, branch_id)
            .groupBy(period_start("transaction_date", period).alias("period_date"))
            .agg(*core_measures())
            .orderBy("period_date"))


def _check_limit(limit: int) -> int:
    if not 1 <= int(limit) <= 50:
        raise ValueError("limit must be between 1 and 50")
    return int(limit)


def _numbered_top(df: DataFrame, order: list[Column], limit: int | None,
                  name: str = "position") -> DataFrame:
    """Keep the first ``limit`` rows in ``order`` and number them 1..n.

    The limit runs as a distributed top-k (``TakeOrderedAndProject``) and
    the numbering window then sees at most ``limit`` rows.
    """
    kept = df.orderBy(*order)
    if limit is not None:
        kept = kept.limit(limit)
    return kept.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(IntegerType()))


def top_branches(ledger: DataFrame, branches: DataFrame, start: dt.datetime, end: dt.datetime,
                 limit: int = 10) -> DataFrame:
    """Top branches by total collected in a range (active or not, not idle)."""
    limit = _check_limit(limit)
    facts = (completed_rows(ledger, start, end).groupBy("branch_id")
             .agg(F.sum("amount").alias("total_collected"),
                  F.count(F.lit(1)).alias("transaction_count")))
    ranked = facts.join(_branch_names(branches), "branch_id", "inner")
    order = [F.col("total_collected").desc_nulls_last(), F.col("branch_id")]
    return (_numbered_top(ranked, order, limit)
            .select("position", "branch_id", "branch_name", "branch_code", "total_collected",
                    "transaction_count")
            .orderBy("position"))


def _collector_totals(rows: DataFrame, users: DataFrame, *keys: str) -> DataFrame:
    facts = (rows.filter(F.col("collector_id").isNotNull())
             .groupBy(*keys, F.col("collector_id").alias("user_id"))
             .agg(F.sum("amount").alias("total_collected"),
                  F.count(F.lit(1)).alias("transaction_count"),
                  mean_half_up(F.sum("amount"), F.count("amount")).alias("avg_transaction")))
    people = users.select(F.col("id").alias("user_id"),
                          joined_name("first_name", "last_name").alias("collector_name"), "email")
    return facts.join(people, "user_id", "inner")


def top_collectors(ledger: DataFrame, users: DataFrame, start: dt.datetime, end: dt.datetime,
                   limit: int = 10) -> DataFrame:
    """Top collecting users by total collected in a range."""
    limit = _check_limit(limit)
    totals = _collector_totals(completed_rows(ledger, start, end), users)
    order = [F.col("total_collected").desc_nulls_last(), F.col("user_id")]
    return (_numbered_top(totals, order, limit)
            .select("position", "user_id", "collector_name", "email", "total_collected",
                    "transaction_count", "avg_transaction")
            .orderBy("position"))


def top_collectors_by_month(ledger: DataFrame, users: DataFrame, year: int,
                            limit: int = 10) -> DataFrame:
    """The top collecting users of every month of a year.

    ``row_number`` partitioned by month with a filter on it is planned as a
    window group limit: each task keeps only its local top rows per month
    before the shuffle.
    """
    limit = _check_limit(limit)
    rows = year_range(completed_rows(ledger), year)
    totals = _collector_totals(rows, users, F.month("transaction_date").alias("month"))
    window = Window.partitionBy("month").orderBy(F.col("total_collected").desc_nulls_last(),
                                                 F.col("user_id"))
    return (totals.withColumn("position", F.row_number().over(window))
            .filter(F.col("position") <= limit)
            .select(F.col("month").cast(IntegerType()), F.col("position").cast(IntegerType()),
                    "user_id", "collector_name", "total_collected", "transaction_count")
            .orderBy("month", "position"))


def ledger_summary(ledger: DataFrame, start: dt.datetime | None = None,
                   end: dt.datetime | None = None, branch_id: int | None = None) -> DataFrame:
    """One row: core measures plus branches and collectors with rows.

    The range applies only when both ends are given. No matching rows give
    counts of 0 and NULL money.
    """
    if start is None or end is None:
        start = end = None
    return completed_rows(ledger, start, end, branch_id).agg(
        *core_measures("total_transactions"),
        F.count_distinct("branch_id").alias("active_branches"),
        F.count_distinct("collector_id").alias("active_collectors"))


def previous_window(start: dt.datetime, end: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """The window of equal length just before [start, end]: from
    ``start - (end - start)`` to one millisecond before ``start``."""
    return start - (end - start), start - dt.timedelta(milliseconds=1)


def _growth(current: Column, previous: Column) -> Column:
    return F.when(previous > 0, percent_half_up(current - previous, previous)) \
        .otherwise(F.lit(100).cast(DecimalType(20, 2)))


def _window_totals(ledger: DataFrame, start: dt.datetime, end: dt.datetime,
                   branch_id: int | None, *keys: str) -> DataFrame:
    """Counts and totals of the current and previous windows in one scan."""
    prev_start, prev_end = previous_window(start, end)
    ts = F.col("transaction_date")
    in_current = ts.between(ts_literal(start), ts_literal(end))
    in_previous = ts.between(ts_literal(prev_start), ts_literal(prev_end))
    rows = completed_rows(ledger, branch_id=branch_id).filter(in_current | in_previous)
    grouped = rows.groupBy(*keys) if keys else rows
    return grouped.agg(
        F.count(F.when(in_current, 1)).alias("current_transactions"),
        F.count(F.when(in_previous, 1)).alias("previous_transactions"),
        F.sum(F.when(in_current, F.col("amount"))).alias("current_collected"),
        F.sum(F.when(in_previous, F.col("amount"))).alias("previous_collected"))


def _growth_columns() -> list[Column]:
    cur_n = F.coalesce("current_transactions", F.lit(0)).cast(LongType())
    prev_n = F.coalesce("previous_transactions", F.lit(0)).cast(LongType())
    cur_v = F.coalesce(F.col("current_collected"), zero_money())
    prev_v = F.coalesce(F.col("previous_collected"), zero_money())
    return [cur_n.alias("current_transactions"), prev_n.alias("previous_transactions"),
            cur_v.alias("current_collected"), prev_v.alias("previous_collected"),
            _growth(cur_n, prev_n).alias("transaction_growth"),
            _growth(cur_v, prev_v).alias("collection_growth")]


def period_growth(ledger: DataFrame, start: dt.datetime, end: dt.datetime,
                  branch_id: int | None = None) -> DataFrame:
    """Growth of count and total against the preceding window of equal length.

    Growth is 100 unless the previous value is above 0, zero to zero
    included.
    """
    return _window_totals(ledger, start, end, branch_id).select(*_growth_columns())


def branch_period_growth(ledger: DataFrame, branches: DataFrame, start: dt.datetime,
                         end: dt.datetime) -> DataFrame:
    """``period_growth`` for every branch at once, one row per branch."""
    totals = _window_totals(ledger, start, end, None, "branch_id")
    return (branches.select(F.col("id").alias("branch_id"))
            .join(totals, "branch_id", "left")
            .select("branch_id", *_growth_columns()))


def branch_stats(ledger: DataFrame, branches: DataFrame, start: dt.datetime | None = None,
                 end: dt.datetime | None = None, branch_id: int | None = None) -> DataFrame:
    """Core measures per branch; a branch without rows has zero counts and
    NULL money. The range applies only when both ends are given."""
    if start is None or end is None:
        start = end = None
    facts = completed_rows(ledger, start, end, branch_id).groupBy("branch_id").agg(*core_measures())
    dims = branches.select(F.col("id").alias("branch_id"))
    if branch_id is not None:
        dims = dims.filter(F.col("branch_id") == F.lit(branch_id))
    return dims.join(facts, "branch_id", "left").select(
        "branch_id",
        F.coalesce("transaction_count", F.lit(0)).cast(LongType()).alias("transaction_count"),
        "total_collected", "avg_transaction",
        F.coalesce("unique_customers", F.lit(0)).cast(LongType()).alias("unique_customers"))


def branch_directory(branches: DataFrame, users: DataFrame, is_active: bool | None = None,
                     branch_id: int | None = None) -> DataFrame:
    """All branch columns plus the manager's name, ordered by branch name."""
    dims = branches
    if is_active is not None:
        dims = dims.filter(F.col("is_active") == F.lit(is_active))
    if branch_id is not None:
        dims = dims.filter(F.col("id") == F.lit(branch_id))
    managers = users.select(F.col("id").alias("manager_id"),
                            joined_name("first_name", "last_name").alias("manager_name"))
    return (dims.join(managers, "manager_id", "left")
            .select("id", "branch_code", "branch_name", "region", "city", "manager_id",
                    "is_active", "manager_name")
            .orderBy("branch_name", "id"))


def transactions_in_range(ledger: DataFrame, start: dt.datetime | None = None,
                          end: dt.datetime | None = None,
                          branch_id: int | None = None) -> DataFrame:
    """Completed ledger rows as stored, for export; each id once."""
    if start is None or end is None:
        start = end = None
    return drop_copies(completed_rows(ledger, start, end, branch_id)
                       .select("id", "branch_id", "customer_id", "collector_id",
                               "transaction_date", "amount", "status"), "id")


def branch_target_attainment(ledger: DataFrame, branches: DataFrame, targets: DataFrame,
                             year: int) -> DataFrame:
    """Year-to-date collections against year-to-date targets, per branch and
    month of ``year``.

    Every branch row gets all twelve months (from a per-branch sequence, not
    a join with a calendar). Monthly completed totals and monthly targets
    (the largest amount where a month has several, 0 if none) are summed
    cumulatively over the branch's months; ``attainment`` is YTD collected
    over YTD target × 100, half-up to 2 places, NULL while the YTD target
    is 0. The running windows see twelve rows per branch.
    """
    monthly = (year_range(completed_rows(ledger), year)
               .groupBy("branch_id", F.month("transaction_date").alias("month"))
               .agg(F.sum("amount").alias("collected")))
    goals = (targets.filter(F.col("target_year") == year)
             .groupBy("branch_id", F.col("target_month").alias("month"))
             .agg(F.max("target_amount").alias("target")))
    grid = branches.select(F.col("id").alias("branch_id"),
                           F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    ytd = Window.partitionBy("branch_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (grid.join(monthly, ["branch_id", "month"], "left")
            .join(goals, ["branch_id", "month"], "left")
            .withColumn("collected", F.coalesce(F.col("collected"), zero_money()))
            .withColumn("target", F.coalesce(F.col("target"), F.lit(0)).cast(MONEY_SUM))
            .withColumn("ytd_collected", F.sum("collected").over(ytd).cast(MONEY_SUM))
            .withColumn("ytd_target", F.sum("target").over(ytd).cast(MONEY_SUM)))
    return rows.select(
        "branch_id", F.col("month").cast(IntegerType()), "collected", "target",
        "ytd_collected", "ytd_target",
        percent_half_up(F.col("ytd_collected"), F.col("ytd_target")).alias("attainment"))
