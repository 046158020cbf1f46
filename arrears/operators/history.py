"""Account histories: bucket migration, event timelines, contact effect and exposure.

Facts are reduced per account, case or day before they are joined, so a key that
holds a large share of all rows reaches the joins as a few aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from arrears.functions.dates import day_number, dpd_bucket, ts_literal
from arrears.functions.numeric import percent_half_up
from arrears.operators.cases import COMPLETED, MONEY_SUM, or_unknown
from arrears.sources.tables import drop_copies

CLOSED = "Closed"
DELINQUENT = "Delinquent"
OPEN_CASES = ("Active", "new", "in_progress")
DEFAULT_TARGET = 150000


def _count(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(LongType()).alias(column)


def _money(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(MONEY_SUM).alias(column)


def month_end_states(snapshots: DataFrame) -> DataFrame:
    """Each account's state at calendar month ends.

    Snapshots of other days don't count. An account with differing snapshots for
    one month end has no state then; equal ones count once. The smallest and the
    largest row of the group tell whether they differ, so copies are combined
    before the shuffle.
    """
    state = F.struct("dpd", "outstanding_amount", "account_status")
    return (snapshots.filter(F.col("snapshot_date") == F.last_day("snapshot_date"))
            .groupBy("account_id", F.col("snapshot_date").alias("month_end"))
            .agg(F.min(state).alias("state"), F.max(state).alias("other"))
            .filter(F.col("state").eqNullSafe(F.col("other")))
            .select("account_id", "month_end", "state.*"))


def roll_rates(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts moving between days-past-due buckets from one month end to the next.

    ``roll_rate`` is the share of the accounts that started in the same bucket of the
    same branch and product. Accounts closed at the first month end, or without a state
    at either, aren't counted.
    """
    months = Window.partitionBy("account_id").orderBy("month_end")
    moves = (month_end_states(snapshots)
             .withColumn("next", F.lead(F.struct("month_end", "dpd", "account_status")).over(months))
             .filter((F.col("next.month_end") == F.last_day(F.date_add("month_end", 1)))
                     & ~F.col("account_status").eqNullSafe(F.lit(CLOSED)))
             .select("account_id", "month_end", "outstanding_amount",
                     dpd_bucket("dpd").alias("from_bucket"),
                     F.when(F.col("next.account_status") == CLOSED, F.lit(CLOSED))
                     .otherwise(dpd_bucket(F.col("next.dpd"))).alias("to_bucket")))
    start = ["month_end", "branch_code", "product_type", "from_bucket"]
    counted = (moves.join(accounts.select("account_id", "branch_code", "product_type"), "account_id")
               .groupBy(*start, "to_bucket")
               .agg(F.count(F.lit(1)).alias("accounts"),
                    F.sum("outstanding_amount").cast(MONEY_SUM).alias("amount")))
    started = F.sum("accounts").over(Window.partitionBy(*start))
    return counted.withColumn("roll_rate", percent_half_up(F.col("accounts"), started))


def present_snapshot(accounts: DataFrame, day: dt.date) -> DataFrame:
    """The accounts as they are now, as snapshot rows dated ``day``."""
    return accounts.select("account_id", F.lit(day).alias("snapshot_date"), "dpd",
                           "outstanding_amount", "account_status")


def account_events(activities: DataFrame, promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Activities, promises and payments as rows of one shape, repeated deliveries removed.

    ``paid`` is the amount of a completed payment. Copies are dropped among the stored
    columns, before they take the common shape.
    """
    acts = drop_copies(activities.select("account_id", "activity_id", "activity_datetime", "activity_type",
                                         "promise_amount", "promise_date"), "activity_id")
    pays = drop_copies(payments.select("account_id", "transaction_id", "payment_date", "transaction_status",
                                       "payment_amount"), "transaction_id")
    no_date, no_text = F.lit(None).cast("date"), F.lit(None).cast(StringType())
    no_money = F.lit(None).cast(DecimalType(18, 2))
    paid = F.when(F.col("transaction_status") == COMPLETED, F.col("payment_amount"))
    return (acts.select(
        "account_id", F.lit("activity").alias("event_type"), F.col("activity_id").alias("event_id"),
        F.col("activity_datetime").alias("event_time"), F.col("activity_type").alias("detail"),
        F.col("promise_amount").alias("amount"), F.col("promise_date").alias("due_date"),
        no_money.alias("paid"))
        .unionByName(promises.select(
            "account_id", F.lit("promise").alias("event_type"), F.col("ptp_id").alias("event_id"),
            F.col("created_date").cast(TimestampNTZType()).alias("event_time"),
            no_text.alias("detail"), no_money.alias("amount"),
            F.col("promise_date").alias("due_date"), no_money.alias("paid")))
        .unionByName(pays.select(
            "account_id", F.lit("payment").alias("event_type"), F.col("transaction_id").alias("event_id"),
            F.col("payment_date").cast(TimestampNTZType()).alias("event_time"),
            F.col("transaction_status").alias("detail"), F.col("payment_amount").alias("amount"),
            no_date.alias("due_date"), paid.alias("paid"))))


def account_timeline(activities: DataFrame, promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Every account's events in time order with the amount collected so far.

    Numbers and running sums are taken within an account's day and shifted by the totals
    of its earlier days, so no task holds the whole history of an account. Events without
    a time come last; those without an account are numbered together. The keys are never
    NULL, so the totals join by plain equality and the events are shuffled once for both.
    """
    events = account_events(activities, promises, payments).withColumns({
        "has_account": F.col("account_id").isNotNull(),
        "account_id": F.coalesce("account_id", F.lit(0)),
        "day": day_number("event_time")})
    account, account_day = ["account_id", "has_account"], ["account_id", "has_account", "day"]
    earlier = Window.partitionBy(*account).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy(*account_day)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("paid").alias("total"))
            .select(*account_day, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("events_before"),
                    F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("paid_before")))
    within = Window.partitionBy(*account_day).orderBy("event_time", "event_type", "event_id")
    so_far = F.sum("paid").over(within.rowsBetween(Window.unboundedPreceding, 0))
    numbered = events.withColumns({"place": F.row_number().over(within), "paid_that_day": so_far})
    return numbered.join(days, account_day).select(
        F.when(F.col("has_account"), F.col("account_id")).alias("account_id"),
        (F.col("events_before") + F.col("place")).alias("seq"),
        "event_type", "event_id", "event_time", "detail", "amount", "due_date",
        (F.col("paid_before") + F.coalesce("paid_that_day", F.lit(0))).cast(MONEY_SUM)
        .alias("collected_so_far"))


def contact_effectiveness(activities: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """How many activities of each type and result a completed payment follows.

    A payment on the activity's account from the same day to ``days`` later counts. Each
    day with a payment marks the days it follows, so activities find their answer by
    an equality join, never by pairing them with payments.
    """
    contacts = (drop_copies(activities.select(
        "activity_id", "account_id", F.to_date("activity_datetime").alias("day"),
        "activity_type", "activity_result"), "activity_id")
        .groupBy("account_id", "day", or_unknown(F.col("activity_type")).alias("activity_type"),
                 or_unknown(F.col("activity_result")).alias("activity_result"))
        .agg(F.count(F.lit(1)).alias("n")))
    followed_days = (payments.filter(F.col("transaction_status") == COMPLETED)
                     .select("account_id", "payment_date").distinct()
                     .select("account_id", F.explode(F.sequence(
                         F.date_sub("payment_date", days), F.col("payment_date"))).alias("day"))
                     .distinct().withColumn("hit", F.lit(True)))
    return (contacts.join(followed_days, ["account_id", "day"], "left")
            .groupBy("activity_type", "activity_result")
            .agg(F.sum("n").alias("activities"),
                 F.coalesce(F.sum(F.when(F.col("hit"), F.col("n"))), F.lit(0)).cast(LongType())
                 .alias("followed"))
            .withColumn("follow_rate", percent_half_up(F.col("followed"), F.col("activities"))))


def customer_exposure(customers: DataFrame, accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """What each person owes over all accounts.

    Customers with one national id are one person, named by the lowest customer id; those
    without a national id stand alone.
    """
    open_cases = (cases.filter(F.col("case_status").isin(*OPEN_CASES))
                  .groupBy("account_id").agg(F.count(F.lit(1)).alias("active_cases")))
    overdue = F.when(F.col("account_status") == DELINQUENT, F.col("outstanding_amount"))
    owed = (accounts.join(open_cases, "account_id", "left").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("outstanding_amount").alias("total_outstanding"),
                 F.sum(overdue).alias("delinquent_outstanding"),
                 F.sum(F.when(F.col("dpd") > 90, overdue)).alias("npl_amount"),
                 F.max("dpd").alias("max_dpd"), F.sum("active_cases").alias("active_cases")))
    national_id = F.nullif(F.trim("national_id"), F.lit(""))
    people = customers.select("customer_id", national_id.alias("national_id"),
                              F.when(national_id.isNull(), F.col("customer_id")).alias("alone"))
    sums = ["accounts", "total_outstanding", "delinquent_outstanding", "npl_amount", "active_cases"]
    return (people.join(owed, "customer_id", "left").groupBy("national_id", "alone")
            .agg(F.min("customer_id").alias("person_id"), F.count(F.lit(1)).alias("customer_count"),
                 F.max("max_dpd").alias("max_dpd"), *(F.sum(c).alias(c) for c in sums))
            .select("person_id", "customer_count", _count("accounts"), _money("total_outstanding"),
                    _money("delinquent_outstanding"), _money("npl_amount"), "max_dpd",
                    _count("active_cases")))


def collector_targets_vs_actual(collectors: DataFrame, targets: DataFrame,
                                payments: DataFrame) -> DataFrame:
    """Each collector's payments per month against the target last set in that month.

    Months with neither payments nor a target are left out. Without a target amount
    the usual monthly target applies.
    """
    collected = (drop_copies(payments.select("transaction_id", "collected_by", "payment_date",
                                             "payment_amount"), "transaction_id")
                 .groupBy(F.col("collected_by").alias("collector_id"),
                          F.trunc("payment_date", "month").alias("month"))
                 .agg(F.sum("payment_amount").alias("collected")))
    last_set = (targets.groupBy("collector_id", F.trunc("performance_date", "month").alias("month"))
                .agg(F.max(F.struct("performance_date", "target_amount")).alias("last")))
    target = F.coalesce("last.target_amount", F.lit(DEFAULT_TARGET)).cast(DecimalType(18, 2))
    return (collected.join(last_set, ["collector_id", "month"], "full")
            .join(collectors.select("collector_id", "employee_name"), "collector_id")
            .select("collector_id", "month", "employee_name", _money("collected"),
                    target.alias("target_amount"))
            .withColumn("achievement_percentage", F.when(
                F.col("target_amount") > 0, percent_half_up(F.col("collected"), F.col("target_amount")))
                .otherwise(F.lit(0)).cast(DecimalType(20, 2))))


def refresh_cases(cases: DataFrame, payments: DataFrame, activities: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """Cases with their last payment and contact dates moved up to the history until ``as_of``.

    Dates never move back.
    """
    paid = (payments.filter((F.col("transaction_status") == COMPLETED)
                            & (F.col("payment_date") <= F.lit(as_of)))
            .groupBy("account_id").agg(F.max("payment_date").alias("newest_payment")))
    contacted = (activities.filter(F.col("activity_datetime") < ts_literal(as_of + dt.timedelta(days=1)))
                 .groupBy("case_id")
                 .agg(F.to_date(F.max("activity_datetime")).alias("newest_contact")))
    return (cases.join(paid, "account_id", "left").join(contacted, "case_id", "left")
            .withColumn("last_payment_date", F.greatest("last_payment_date", "newest_payment"))
            .withColumn("last_contact_date", F.greatest("last_contact_date", "newest_contact"))
            .select(*cases.columns))


def daily_report_archive(activities: DataFrame, cases: DataFrame, customers: DataFrame,
                         users: DataFrame, payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The daily report's totals for every day of the history, breakdowns as maps.

    It covers activities whose case, customer and collector exist and completed payments
    whose account and customer exist. Rows are counted per day and value before the maps
    are built.
    """
    known_cases = cases.join(customers, "customer_id", "left_semi").select("case_id")
    known_accounts = accounts.join(customers, "customer_id", "left_semi").select("account_id")
    acts = (drop_copies(activities.select("activity_id", "case_id", "collector_id", "activity_type",
                                          "activity_result", "activity_datetime"), "activity_id")
            .join(known_cases, "case_id", "left_semi")
            .join(users.select(F.col("id").alias("collector_id")), "collector_id", "left_semi")
            .groupBy(F.to_date("activity_datetime").alias("report_date"), "activity_type",
                     "activity_result").agg(F.count(F.lit(1)).alias("n"))
            .select("report_date", "n", F.lit(None).cast(MONEY_SUM).alias("amount"),
                    F.expr("stack(2, 'type', activity_type, 'result', activity_result) "
                           "as (dimension, value)")))
    pays = (drop_copies(payments.filter(F.col("transaction_status") == COMPLETED)
                        .select("transaction_id", "account_id", "payment_date", "payment_amount",
                                "payment_method"), "transaction_id")
            .join(known_accounts, "account_id", "left_semi")
            .groupBy(F.col("payment_date").alias("report_date"), F.col("payment_method").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_amount").alias("amount"))
            .withColumn("dimension", F.lit("method")))

    def total(dimension: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("dimension") == dimension, F.col("n"))), F.lit(0))

    def counts(dimension: str) -> Column:
        return F.map_from_entries(F.collect_list(
            F.when(F.col("dimension") == dimension, F.struct("value", "n"))))

    return (acts.unionByName(pays)
            .groupBy("report_date", "dimension", or_unknown(F.col("value")).alias("value"))
            .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
            .groupBy("report_date")
            .agg(total("type").alias("total_activities"), total("method").alias("total_payments"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount_collected"),
                 counts("type").alias("activities_by_type"),
                 counts("result").alias("activities_by_result"),
                 counts("method").alias("payment_methods")))
