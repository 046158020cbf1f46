"""Portfolio and delinquency reports over accounts, cases, payments and
promises to pay.

``branch`` selects accounts by their exact ``branch_code``; ``None`` or
``'all'`` means every branch. Payments of any status count here. Payments
and activities may arrive more than once, so they are de-duplicated after
filtering, with a whole-row DISTINCT whose map-side step collapses copies
before the shuffle (see ``arrears.sources.tables.drop_copies``). Facts are
aggregated per account, branch code, collector or day before they are
joined, so hot keys are combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from arrears.functions import (day_bounds, dpd_bucket, dpd_bucket_order, full_name,
                               percent_half_up, ratio_half_up, week_of_year_label)
from arrears.sources.tables import drop_copies

DELINQUENT = "Delinquent"
OPEN_CASE_STATUSES = ["Active", "new", "in_progress"]
NPL_DPD = 90
TREND_TARGET = 400000
DAILY_TARGET = 150000
COLLECTOR_TARGET = 150000
MONEY_SUM = DecimalType(28, 2)


def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _zero_pct() -> Column:
    return F.lit(0).cast(DecimalType(20, 2))


def branch_accounts(accounts: DataFrame, branch: str | None = None) -> DataFrame:
    """Accounts of one branch code (exact match), or all of them."""
    if branch is None or branch == "all":
        return accounts
    return accounts.filter(F.col("branch_code") == F.lit(branch))


def delinquent_accounts(accounts: DataFrame, branch: str | None = None) -> DataFrame:
    return branch_accounts(accounts, branch).filter(F.col("account_status") == DELINQUENT)


def payments_on_accounts(payments: DataFrame, accounts: DataFrame, since: dt.date | None = None,
                         until: dt.date | None = None, *extra: str) -> DataFrame:
    """Distinct payments (any status) on existing accounts, optionally dated
    within [since, until]; ``extra`` account columns are carried along."""
    rows = payments
    if since is not None:
        rows = rows.filter(F.col("payment_date") >= F.lit(since))
    if until is not None:
        rows = rows.filter(F.col("payment_date") <= F.lit(until))
    rows = drop_copies(rows.select("transaction_id", "account_id", "payment_date",
                                   "payment_amount"), "transaction_id")
    return rows.join(accounts.select("account_id", *extra), "account_id", "inner")


def promises_on_accounts(promises: DataFrame, accounts: DataFrame, since: dt.date,
                         *extra: str) -> DataFrame:
    """Promises with ``promise_date`` on or after ``since`` on existing accounts."""
    rows = promises.filter(F.col("promise_date") >= F.lit(since)) \
        .select("ptp_id", "account_id", "promise_date", "kept_flag")
    return rows.join(accounts.select("account_id", *extra), "account_id", "inner")


def _case_counts(cases: DataFrame, statuses: list[str] | None) -> DataFrame:
    rows = cases if statuses is None else cases.filter(F.col("case_status").isin(statuses))
    return rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_cases"))


def _delinquency_measures(keys: list[str], legacy_figures: bool) -> list[Column]:
    outstanding = F.col("outstanding_amount")
    dpd = F.col("dpd")
    if legacy_figures:
        # The legacy reports join each account to its cases, so an account's
        # balance and DPD count once per case (at least once).
        w = F.greatest(F.coalesce(F.col("n_cases"), F.lit(0)), F.lit(1))
        total = F.sum(outstanding * w)
        npl = F.sum(F.when(dpd > NPL_DPD, outstanding * w).otherwise(F.lit(0)))
        avg_dpd = (F.sum(F.when(dpd.isNotNull(), dpd * w)).cast("double")
                   / F.sum(F.when(dpd.isNotNull(), w)).cast("double"))
        active = F.coalesce(F.sum("n_active"), F.lit(0))
    else:
        total = F.sum(outstanding)
        npl = F.sum(F.when(dpd > NPL_DPD, outstanding).otherwise(F.lit(0)))
        avg_dpd = F.avg(dpd)
        active = F.coalesce(F.sum("n_active"), F.lit(0))
    return [
        F.count(F.lit(1)).alias("total_accounts"),
        total.cast(MONEY_SUM).alias("total_outstanding"),
        active.cast(LongType()).alias("active_cases"),
        avg_dpd.alias("avg_dpd"),
        npl.cast(MONEY_SUM).alias("npl_amount"),
        percent_half_up(npl, total).alias("npl_ratio"),
    ]


def _delinquency(accounts: DataFrame, cases: DataFrame, branch: str | None,
                 legacy_figures: bool, keys: list[str]) -> DataFrame:
    base = delinquent_accounts(accounts, branch).select(
        "account_id", "branch_code", "outstanding_amount", "dpd")
    # Aggregate cases to one row per account before joining, so every
    # account's balance counts once however many cases it has.
    active_statuses = ["Active"] if legacy_figures else OPEN_CASE_STATUSES
    joined = base.join(_case_counts(cases, active_statuses)
                       .withColumnRenamed("n_cases", "n_active"), "account_id", "left")
    if legacy_figures:
        joined = joined.join(_case_counts(cases, None), "account_id", "left")
    grouped = joined.groupBy(*keys) if keys else joined
    return grouped.agg(*_delinquency_measures(keys, legacy_figures))


def delinquency_summary(accounts: DataFrame, cases: DataFrame, branch: str | None = None,
                        legacy_figures: bool = False) -> DataFrame:
    """One row over delinquent accounts: count, outstanding, open cases, mean
    DPD, non-performing (DPD > 90) amount and its share of outstanding.

    ``legacy_figures`` reproduces the legacy reports' figures: balances weighted
    by case count and only the literal ``'Active'`` status counted.
    """
    return _delinquency(accounts, cases, branch, legacy_figures, [])


def delinquency_by_branch(accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """The delinquency summary for every stored branch code at once."""
    return _delinquency(accounts, cases, None, False, ["branch_code"])


def recent_collections(payments: DataFrame, accounts: DataFrame, as_of: dt.date,
                       branch: str | None = None, lookback_days: int = 30) -> DataFrame:
    """Total collected and distinct paying accounts since ``as_of - 30 days``
    (no upper bound: future-dated payments count)."""
    since = as_of - dt.timedelta(days=lookback_days)
    rows = payments_on_accounts(payments, branch_accounts(accounts, branch), since)
    return rows.agg(F.sum("payment_amount").alias("total_collected"),
                    F.count_distinct("account_id").alias("accounts_collected"))


def promise_kept_rate(promises: DataFrame, accounts: DataFrame, as_of: dt.date,
                      branch: str | None = None, lookback_days: int = 30) -> DataFrame:
    """Promises due since ``as_of - 30 days`` and the share kept (a NULL
    flag is not kept); promises not yet due count too."""
    since = as_of - dt.timedelta(days=lookback_days)
    rows = promises_on_accounts(promises, branch_accounts(accounts, branch), since)
    total = F.count(F.lit(1))
    kept = F.count(F.when(F.col("kept_flag"), 1))
    return rows.agg(total.alias("total_ptps"), kept.alias("kept_ptps"),
                    percent_half_up(kept, total).alias("ptp_kept_rate"))


def portfolio_kpis(accounts: DataFrame, cases: DataFrame, payments: DataFrame,
                   promises: DataFrame, as_of: dt.date, branch: str | None = None,
                   legacy_figures: bool = False) -> DataFrame:
    """The portfolio dashboard row, NULLs as 0.

    Three one-row aggregates (delinquency, recent collections, promises)
    are combined into one row; the mean DPD is truncated to an integer and the
    collection rate is payments on all accounts over delinquent outstanding.
    """
    delinquent = delinquent_accounts(accounts, branch).select("account_id", "outstanding_amount",
                                                              "dpd")
    if legacy_figures:
        summary = delinquency_summary(accounts, cases, branch, True).select(
            "total_outstanding", "total_accounts", "npl_ratio",
            F.col("avg_dpd").cast(IntegerType()).alias("avg_dpd_int"))
    else:
        summary = delinquent.agg(
            F.sum("outstanding_amount").alias("total_outstanding"),
            F.count(F.lit(1)).alias("total_accounts"),
            percent_half_up(F.sum(F.when(F.col("dpd") > NPL_DPD, F.col("outstanding_amount"))
                                  .otherwise(F.lit(0))),
                            F.sum("outstanding_amount")).alias("npl_ratio"),
            F.call_function("div", F.sum("dpd"), F.count("dpd")).cast(IntegerType())
            .alias("avg_dpd_int"))
    # The collection and promise figures are one-row aggregates attached as
    # scalar subqueries, each planned and run once.
    collected = recent_collections(payments, accounts, as_of, branch).select("total_collected")
    ptp = promise_kept_rate(promises, accounts, as_of, branch).select(
        F.struct("total_ptps", "ptp_kept_rate"))
    row = (summary.withColumn("total_collected", collected.scalar())
           .withColumn("_ptp", ptp.scalar())
           .select("*", "_ptp.total_ptps", "_ptp.ptp_kept_rate"))
    outstanding = F.coalesce(F.col("total_outstanding"), _zero())
    collected_total = F.coalesce(F.col("total_collected"), _zero())
    rate = F.when(outstanding > 0, percent_half_up(collected_total, outstanding)) \
        .otherwise(_zero_pct())
    return row.select(
        outstanding.alias("total_outstanding"),
        collected_total.alias("total_collected"),
        rate.alias("collection_rate"),
        F.coalesce("total_accounts", F.lit(0)).cast(LongType()).alias("active_accounts"),
        F.coalesce("total_ptps", F.lit(0)).cast(LongType()).alias("promises_to_pay"),
        F.coalesce(F.col("ptp_kept_rate"), _zero_pct()).alias("ptp_kept_rate"),
        F.coalesce("avg_dpd_int", F.lit(0)).cast(IntegerType()).alias("avg_dpd"),
        F.coalesce(F.col("npl_ratio"), _zero_pct()).alias("npl_ratio"))


def portfolio_kpis_by_branch(branches: DataFrame, accounts: DataFrame, payments: DataFrame,
                             promises: DataFrame, as_of: dt.date,
                             lookback_days: int = 30) -> DataFrame:
    """The KPI row for every branch code of the branch table at once."""
    since = as_of - dt.timedelta(days=lookback_days)
    codes = branches.select("branch_code").distinct()
    delinquent = (delinquent_accounts(accounts).groupBy("branch_code")
                  .agg(F.sum("outstanding_amount").alias("total_outstanding"),
                       F.count(F.lit(1)).alias("active_accounts")))
    collected = (payments_on_accounts(payments, accounts, since, None, "branch_code")
                 .groupBy("branch_code").agg(F.sum("payment_amount").alias("total_collected")))
    kept = F.count(F.when(F.col("kept_flag"), 1))
    ptp = (promises_on_accounts(promises, accounts, since, "branch_code")
           .groupBy("branch_code")
           .agg(F.count(F.lit(1)).alias("promises_to_pay"),
                percent_half_up(kept, F.count(F.lit(1))).alias("ptp_kept_rate")))
    joined = codes.join(delinquent, "branch_code", "left").join(collected, "branch_code", "left") \
        .join(ptp, "branch_code", "left")
    outstanding = F.coalesce(F.col("total_outstanding"), _zero())
    total = F.coalesce(F.col("total_collected"), _zero())
    return joined.select(
        "branch_code", outstanding.alias("total_outstanding"),
        F.coalesce("active_accounts", F.lit(0)).cast(LongType()).alias("active_accounts"),
        total.alias("total_collected"),
        F.when(outstanding > 0, percent_half_up(total, outstanding)).otherwise(_zero_pct())
        .alias("collection_rate"),
        F.coalesce("promises_to_pay", F.lit(0)).cast(LongType()).alias("promises_to_pay"),
        F.coalesce(F.col("ptp_kept_rate"), _zero_pct()).alias("ptp_kept_rate"))


# ---------------------------------------------------------------- trends

def _trend_window(period: str, as_of: dt.date) -> tuple[str, dt.date]:
    """Normalised period and lookback start: 30 days, 12 weeks or 12 months."""
    if period == "weekly":
        return period, as_of - dt.timedelta(weeks=12)
    if period == "monthly":
        month = as_of.month - 12
        year = as_of.year + (month - 1) // 12
        month = (month - 1) % 12 + 1
        day = min(as_of.day, _month_length(year, month))
        return period, dt.date(year, month, day)
    return "daily", as_of - dt.timedelta(days=30)


def _month_length(year: int, month: int) -> int:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (nxt - dt.timedelta(days=1)).day


def trend_label(day: Column, period: str) -> Column:
    """Period label of a date: ``YYYY-MM-DD``, ``YYYY-WW`` or ``YYYY-MM``."""
    if period == "weekly":
        return week_of_year_label(day)
    if period == "monthly":
        return F.date_format(day, "yyyy-MM")
    return F.date_format(day, "yyyy-MM-dd")


def _day_spine(since: dt.date, until: dt.date) -> Column:
    """One row per day from ``since`` to ``until`` (a generator, not a join)."""
    return F.explode(F.sequence(F.lit(since), F.lit(until)))


def collection_trends(payments: DataFrame, promises: DataFrame, accounts: DataFrame,
                      as_of: dt.date, period: str = "daily", branch: str | None = None,
                      target: int = TREND_TARGET) -> DataFrame:
    """Gap-filled series of collections, paying accounts and promises.

    The spine holds the distinct labels of every day from the lookback
    start to ``as_of`` (31 days, the weeks touched by 12 weeks, or 13
    months); an unknown period means daily. Rows dated after ``as_of``
    count only where their label is on the spine.
    """
    period, since = _trend_window(period, as_of)
    scoped = branch_accounts(accounts, branch)
    spark = payments.sparkSession
    spine = (spark.range(1).select(_day_spine(since, as_of).alias("day"))
             .select(trend_label(F.col("day"), period).alias("date")).distinct())
    collected = (payments_on_accounts(payments, scoped, since)
                 .groupBy(trend_label(F.col("payment_date"), period).alias("date"))
                 .agg(F.sum("payment_amount").alias("collected"),
                      F.count_distinct("account_id").alias("accounts")))
    ptp = (promises_on_accounts(promises, scoped, since)
           .groupBy(trend_label(F.col("promise_date"), period).alias("date"))
           .agg(F.count(F.lit(1)).alias("ptp")))
    return (spine.join(collected, "date", "left").join(ptp, "date", "left")
            .select("date", F.coalesce(F.col("collected"), _zero()).alias("collected"),
                    F.coalesce("accounts", F.lit(0)).cast(LongType()).alias("accounts"),
                    F.coalesce("ptp", F.lit(0)).cast(LongType()).alias("ptp"),
                    F.lit(target).cast(IntegerType()).alias("target"))
            .orderBy("date"))


def collection_trends_by_branch(branches: DataFrame, accounts: DataFrame, payments: DataFrame,
                                promises: DataFrame, as_of: dt.date,
                                target: int = TREND_TARGET) -> DataFrame:
    """The daily 31-day series for every branch code of the branch table.

    The spine is generated per branch row (``explode(sequence)``), not by
    joining branches to a calendar.
    """
    _, since = _trend_window("daily", as_of)
    spine = (branches.select("branch_code").distinct()
             .select("branch_code", _day_spine(since, as_of).alias("day")))
    collected = (payments_on_accounts(payments, accounts, since, None, "branch_code")
                 .groupBy("branch_code", F.col("payment_date").alias("day"))
                 .agg(F.sum("payment_amount").alias("collected"),
                      F.count_distinct("account_id").alias("accounts")))
    ptp = (promises_on_accounts(promises, accounts, since, "branch_code")
           .groupBy("branch_code", F.col("promise_date").alias("day"))
           .agg(F.count(F.lit(1)).alias("ptp")))
    return (spine.join(collected, ["branch_code", "day"], "left")
            .join(ptp, ["branch_code", "day"], "left")
            .select("branch_code", F.date_format("day", "yyyy-MM-dd").alias("date"),
                    F.coalesce(F.col("collected"), _zero()).alias("collected"),
                    F.coalesce("accounts", F.lit(0)).cast(LongType()).alias("accounts"),
                    F.coalesce("ptp", F.lit(0)).cast(LongType()).alias("ptp"),
                    F.lit(target).cast(IntegerType()).alias("target")))


# ---------------------------------------------------------------- aging

def _aging(accounts: DataFrame, branch: str | None, keys: list[str]) -> DataFrame:
    rows = delinquent_accounts(accounts, branch).select(
        *keys, dpd_bucket("dpd").alias("bucket"), "outstanding_amount")
    grouped = (rows.groupBy(*keys, "bucket")
               .agg(F.count(F.lit(1)).alias("count"),
                    F.sum("outstanding_amount").alias("amount")))
    # At most six rows per key: the share-of-total window is cheap.
    base = F.sum("amount").over(Window.partitionBy(*keys) if keys else Window.partitionBy())
    return grouped.select(*keys, "bucket",
                          dpd_bucket_order("bucket").cast(IntegerType()).alias("bucket_order"),
                          "count", "amount", percent_half_up(F.col("amount"), base)
                          .alias("percentage"))


def aging_buckets(accounts: DataFrame, branch: str | None = None) -> DataFrame:
    """Delinquent accounts by DPD bucket with each bucket's share of
    delinquent outstanding, in bucket order; empty buckets have no row."""
    return (_aging(accounts, branch, [])
            .select("bucket", "bucket_order", "count", "amount", "percentage")
            .orderBy("bucket_order"))


def aging_by_branch(accounts: DataFrame) -> DataFrame:
    """Aging buckets for every stored branch code at once."""
    return _aging(accounts, None, ["branch_code"]).select(
        "branch_code", "bucket", "count", "amount", "percentage")


# ---------------------------------------------------------------- collectors

def collector_scorecard(users: DataFrame, cases: DataFrame, payments: DataFrame,
                        promises: DataFrame, as_of: dt.date, lookback_days: int = 30,
                        branch: str | None = None, accounts: DataFrame | None = None,
                        target: int = COLLECTOR_TARGET) -> DataFrame:
    """Per active collector: assigned cases and amount, recent collections,
    target, promises obtained and kept, and the kept rate.

    Each fact is aggregated per collector before the joins, so no measure
    is multiplied by another fact's rows. ``branch`` only selects
    collectors holding a case there (needs ``accounts``); their measures
    cover all branches.
    """
    since = as_of - dt.timedelta(days=lookback_days)
    people = users.filter((F.col("role") == "collector") & F.col("is_active")).select(
        F.col("id").alias("collector_id"), "first_name", "last_name")
    if branch is not None and branch != "all":
        if accounts is None:
            raise ValueError("a branch filter needs the accounts table")
        holders = (cases.select("account_id", F.col("assigned_collector_id").alias("collector_id"))
                   .join(branch_accounts(accounts, branch).select("account_id"), "account_id",
                         "left_semi")
                   .select("collector_id"))
        people = people.join(holders, "collector_id", "left_semi")
    case_totals = (cases.filter(F.col("assigned_collector_id").isNotNull())
                   .groupBy(F.col("assigned_collector_id").alias("collector_id"))
                   .agg(F.count(F.lit(1)).alias("cases"),
                        F.sum("total_outstanding").alias("assigned_amount")))
    collected = (payments.filter((F.col("payment_date") >= F.lit(since))
                                 & F.col("collected_by").isNotNull())
                 .select("transaction_id", "collected_by", "payment_amount")
                 .transform(lambda df: drop_copies(df, "transaction_id"))
                 .groupBy(F.col("collected_by").alias("collector_id"))
                 .agg(F.sum("payment_amount").alias("collected")))
    kept = F.count(F.when(F.col("kept_flag"), 1))
    ptp = (promises.filter((F.col("created_date") >= F.lit(since))
                           & F.col("collector_id").isNotNull())
           .groupBy("collector_id")
           .agg(F.count(F.lit(1)).alias("ptp_obtained"), kept.alias("ptp_kept")))
    joined = (people.join(case_totals, "collector_id", "left")
              .join(collected, "collector_id", "left").join(ptp, "collector_id", "left"))
    obtained = F.coalesce("ptp_obtained", F.lit(0)).cast(LongType())
    kept_n = F.coalesce("ptp_kept", F.lit(0)).cast(LongType())
    return (joined.select(
        "collector_id", full_name("first_name", "last_name").alias("name"),
        F.coalesce("cases", F.lit(0)).cast(LongType()).alias("cases"),
        F.col("assigned_amount").cast(MONEY_SUM).alias("assigned_amount"),
        F.coalesce(F.col("collected"), _zero()).alias("collected"),
        F.lit(target).cast(IntegerType()).alias("target"),
        obtained.alias("ptp_obtained"), kept_n.alias("ptp_kept"),
        percent_half_up(kept_n, obtained).alias("ptp_rate"))
        .orderBy(F.col("collected").desc(), F.col("collector_id")))


# ---------------------------------------------------------------- products

def _npf(accounts: DataFrame, branch: str | None, keys: list[str]) -> DataFrame:
    outstanding = F.col("outstanding_amount")
    npl = F.sum(F.when(F.col("dpd") > NPL_DPD, outstanding).otherwise(F.lit(0)))
    return (branch_accounts(accounts, branch)
            .groupBy(*keys, F.col("product_type").alias("product"))
            .agg(npl.cast(MONEY_SUM).alias("amount"),
                 percent_half_up(npl, F.sum(outstanding)).alias("npf")))


def product_npf(accounts: DataFrame, branch: str | None = None) -> DataFrame:
    """Non-performing amount and ratio per product over accounts of any
    status; ordered by ratio descending with NULL first."""
    return _npf(accounts, branch, []).orderBy(F.col("npf").desc_nulls_first(), "product")


def product_npf_by_branch(accounts: DataFrame) -> DataFrame:
    """Non-performing amount and ratio per stored branch code and product."""
    return _npf(accounts, None, ["branch_code"]).select("branch_code", "product", "amount", "npf")


# ---------------------------------------------------------------- daily collections

def daily_collections_range(payments: DataFrame, accounts: DataFrame, activities: DataFrame,
                            start: dt.date, end: dt.date, branch: str | None = None,
                            collector: int | str | None = None, target: int = DAILY_TARGET,
                            legacy_figures: bool = False) -> DataFrame:
    """Per day with payments: paying accounts, collected amount, and the
    distinct activities (all types, and visits) that day on paying accounts.

    Money counts once per payment; ``legacy_figures`` weights each
    payment by the number of same-day activities on its account (at least
    one), as the legacy reports did.
    """
    if collector is not None and str(collector) != "all":
        payments = payments.filter(F.col("collected_by") == F.lit(int(collector)))
    rows = payments_on_accounts(payments, branch_accounts(accounts, branch), start, end)
    paid = rows.select("account_id", F.col("payment_date").alias("day")).distinct()
    low, _ = day_bounds(start)
    _, high = day_bounds(end)
    acts = (activities.filter((F.col("activity_datetime") >= low)
                              & (F.col("activity_datetime") < high))
            .select("activity_id", "account_id", F.to_date("activity_datetime").alias("day"),
                    "activity_type")
            .transform(lambda df: drop_copies(df, "activity_id"))
            .join(paid, ["account_id", "day"], "left_semi"))
    per_account = acts.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("activity_type") == "Visit", 1)).alias("visits"))
    if legacy_figures:
        weighted = rows.join(per_account.select("account_id", F.col("day").alias("payment_date"),
                                                "calls"),
                             ["account_id", "payment_date"], "left")
        money = F.sum(F.col("payment_amount") * F.greatest(F.coalesce("calls", F.lit(0)),
                                                           F.lit(1))).cast(MONEY_SUM)
    else:
        weighted = rows
        money = F.sum("payment_amount")
    pay = weighted.groupBy(F.col("payment_date").alias("date")).agg(
        F.count_distinct("account_id").alias("accounts"), money.alias("collected"))
    act = per_account.groupBy(F.col("day").alias("date")).agg(
        F.sum("calls").alias("calls"), F.sum("visits").alias("visits"))
    return (pay.join(act, "date", "left")
            .select("date", "accounts", "collected",
                    F.coalesce("calls", F.lit(0)).cast(LongType()).alias("calls"),
                    F.coalesce("visits", F.lit(0)).cast(LongType()).alias("visits"),
                    F.lit(target).cast(IntegerType()).alias("target"))
            .orderBy("date"))


def daily_collections(payments: DataFrame, accounts: DataFrame, activities: DataFrame,
                      day: dt.date, branch: str | None = None, collector: int | str | None = None,
                      target: int = DAILY_TARGET, legacy_figures: bool = False) -> DataFrame:
    """One day's collections row; no row when the day has no payments."""
    return daily_collections_range(payments, accounts, activities, day, day, branch, collector,
                                   target, legacy_figures)


# ---------------------------------------------------------------- promise follow-through

def promise_followthrough(promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Check each promise to pay against the completed payments its account
    received from the day the promise was made to its promised date.

    ``paid_in_window`` sums those payments (each transaction once);
    ``paid_flag`` is whether it is above 0; ``flag_agrees`` compares that
    with the stored ``kept_flag`` (NULL where either is unknown).

    No promise is paired with individual payments. Payments are summed per
    account and day, a running total over each account's days gives the
    cumulative amount paid up to any day, and each promise reads that total
    at two probe days (the day before it was made and its promised date):
    the difference is what was paid in between. Every window partition
    holds at most one row per calendar day of one account, so an account
    with a very large share of payments still makes a small partition.
    """
    daily = (drop_copies(payments.filter(F.col("transaction_status") == "completed")
                         .select("transaction_id", "account_id", "payment_date",
                                 "payment_amount"), "transaction_id")
             .groupBy("account_id", F.col("payment_date").alias("day"))
             .agg(F.sum("payment_amount").alias("paid")))
    dated = promises.filter(F.col("promise_date").isNotNull())
    probes = (dated.select("account_id", F.date_sub("created_date", 1).alias("day"))
              .unionByName(dated.select("account_id", F.col("promise_date").alias("day")))
              .distinct().withColumn("paid", F.lit(None).cast(DecimalType(18, 2))))
    running = Window.partitionBy("account_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = (daily.unionByName(probes).groupBy("account_id", "day")
                  .agg(F.sum("paid").alias("paid"))
                  .select("account_id", "day",
                          F.coalesce(F.sum("paid").over(running), F.lit(0)).alias("to_date")))
    before = cumulative.select("account_id", F.col("day").alias("_start"),
                               F.col("to_date").alias("_before"))
    upto = cumulative.select("account_id", F.col("day").alias("promise_date"),
                             F.col("to_date").alias("_upto"))
    joined = (promises.withColumn("_start", F.date_sub("created_date", 1))
              .join(before, ["account_id", "_start"], "left")
              .join(upto, ["account_id", "promise_date"], "left"))
    paid = F.when(F.col("promise_date").isNotNull(),
                  (F.col("_upto") - F.col("_before")).cast(MONEY_SUM))
    paid_flag = paid > 0
    return joined.select(
        "ptp_id", "account_id", "collector_id", "created_date", "promise_date", "kept_flag",
        paid.alias("paid_in_window"), paid_flag.alias("paid_flag"),
        (F.col("kept_flag") == paid_flag).alias("flag_agrees"))


def collector_monthly_performance(users: DataFrame, payments: DataFrame, promises: DataFrame,
                                  activities: DataFrame) -> DataFrame:
    """Per collector (a users row) and calendar month with any activity:
    completed payments collected (each transaction once), promises obtained
    (by creation month) and kept, activities and visits (each activity once).

    Each fact is aggregated per collector and month on its own, so the
    automated dialer's share is combined map-side, and the three small
    aggregates are then joined on (collector, month).
    """
    month = "month"
    pay = (drop_copies(payments.filter((F.col("transaction_status") == "completed")
                                       & F.col("collected_by").isNotNull())
                       .select("transaction_id", "collected_by", "payment_date",
                               "payment_amount"), "transaction_id")
           .groupBy(F.col("collected_by").alias("collector_id"),
                    F.trunc("payment_date", "month").alias(month))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum("payment_amount").alias("collected")))
    ptp = (promises.filter(F.col("collector_id").isNotNull())
           .groupBy("collector_id", F.trunc("created_date", "month").alias(month))
           .agg(F.count(F.lit(1)).alias("ptp_obtained"),
                F.count(F.when(F.col("kept_flag"), 1)).alias("ptp_kept")))
    acts = (drop_copies(activities.filter(F.col("collector_id").isNotNull())
                        .select("activity_id", "collector_id", "activity_datetime",
                                "activity_type"), "activity_id")
            .groupBy("collector_id",
                     F.trunc(F.to_date("activity_datetime"), "month").alias(month))
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count(F.when(F.col("activity_type") == "Visit", 1)).alias("visits")))
    keys = ["collector_id", month]
    joined = (pay.join(ptp, keys, "full").join(acts, keys, "full")
              .join(users.select(F.col("id").alias("collector_id")), "collector_id", "left_semi"))
    zero = F.lit(0).cast(LongType())
    return joined.select(
        "collector_id", F.col(month).alias("month_start"),
        F.coalesce("payments", zero).alias("payments"),
        F.coalesce(F.col("collected"), _zero()).alias("collected"),
        F.coalesce("ptp_obtained", zero).alias("ptp_obtained"),
        F.coalesce("ptp_kept", zero).alias("ptp_kept"),
        percent_half_up(F.col("ptp_kept"), F.col("ptp_obtained")).alias("ptp_rate"),
        F.coalesce("activities", zero).alias("activities"),
        F.coalesce("visits", zero).alias("visits"))


def collector_workload(cases: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Per assigned collector (a users row): open cases (``Active``, ``new``
    or ``in_progress``), their outstanding, how many have a next action
    date before ``as_of`` (overdue follow-ups), and the mean days since last
    contact (half-up to 2 places, over cases with a contact date).

    Cases are aggregated per collector first (combined map-side, so a
    collector holding a large share of cases costs no more), then joined
    to the users.
    """
    open_cases = cases.filter(F.col("case_status").isin(OPEN_CASE_STATUSES)
                              & F.col("assigned_collector_id").isNotNull())
    since_contact = F.datediff(F.lit(as_of), F.col("last_contact_date"))
    per_collector = open_cases.groupBy(F.col("assigned_collector_id").alias("collector_id")).agg(
        F.count(F.lit(1)).alias("open_cases"),
        F.sum("total_outstanding").cast(MONEY_SUM).alias("open_outstanding"),
        F.count(F.when(F.col("next_action_date") < F.lit(as_of), 1)).alias("overdue_actions"),
        ratio_half_up(F.sum(since_contact), F.count(since_contact), 2)
        .alias("avg_days_since_contact"))
    people = users.select(F.col("id").alias("collector_id"),
                          full_name("first_name", "last_name").alias("name"))
    return per_collector.join(people, "collector_id", "inner").select(
        "collector_id", "name", "open_cases", "open_outstanding", "overdue_actions",
        "avg_days_since_contact")
