"""Following up overdue accounts: cures, recoveries by opening month, reminders and case checks.

Payments are reduced to one row per account and day before they meet cases or promises, and
running totals take the place of joins by date range, so a busy account stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from arrears.functions import full_name
from arrears.functions.numeric import percent_half_up
from arrears.operators.cases import COMPLETED, MONEY_SUM, UNASSIGNED
from arrears.operators.history import CLOSED, DELINQUENT, OPEN_CASES, month_end_states
from arrears.sources.tables import drop_copies


def _month_number(column: str):
    return F.year(column) * 12 + F.month(column)


def cure_rates(snapshots: DataFrame, accounts: DataFrame, watched_months: int = 3) -> DataFrame:
    """Overdue accounts back to zero days past due a month later, and those that fall behind again.

    Only accounts with a state at both month ends count. ``relapsed`` is NULL until the
    snapshots cover the ``watched_months`` after the cure.
    """
    month_ends = snapshots.filter(F.col("snapshot_date") == F.last_day("snapshot_date"))
    newest = month_ends.agg(F.max(_month_number("snapshot_date"))).scalar()
    months = Window.partitionBy("account_id").orderBy("month")
    is_open = ~F.col("account_status").eqNullSafe(F.lit(CLOSED))
    states = (month_end_states(snapshots).withColumn("month", _month_number("month_end"))
              .withColumn("late", F.coalesce((F.col("dpd") > 0) & is_open, F.lit(False)))
              .withColumn("clear", F.coalesce((F.col("dpd") == 0) & is_open, F.lit(False)))
              .withColumn("cured", F.max("clear").over(months.rangeBetween(1, 1)))
              .withColumn("again", F.max("late").over(months.rangeBetween(2, 1 + watched_months))))
    return (states.filter(F.col("late") & F.col("cured").isNotNull())
            .join(accounts.select("account_id", "branch_code", "product_type"), "account_id")
            .groupBy("month_end", "branch_code", "product_type")
            .agg(F.count(F.lit(1)).alias("overdue"), F.count_if("cured").alias("cured"),
                 F.count_if(F.col("cured") & F.col("again")).alias("back"))
            .select("month_end", "branch_code", "product_type", "overdue", "cured",
                    percent_half_up(F.col("cured"), F.col("overdue")).alias("cure_rate"),
                    F.when(_month_number("month_end") + 1 + watched_months <= newest, F.col("back"))
                    .alias("relapsed")))


def _paid_days(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Completed payments up to ``as_of``, summed per account and day."""
    rows = payments.filter((F.col("transaction_status") == COMPLETED) & (F.col("payment_date") <= F.lit(as_of))
                           & F.col("account_id").isNotNull())
    return (drop_copies(rows.select("transaction_id", "account_id", "payment_date", "payment_amount"), "transaction_id")
            .groupBy("account_id", F.col("payment_date").alias("day"))
            .agg(F.coalesce(F.sum("payment_amount"), F.lit(0)).cast(MONEY_SUM).alias("paid")))


def recovery_curves(cases: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Collections on the cases opened in each month, by months since opening, without gaps.

    A payment belongs to the newest case opened on its account by that day.
    """
    opened = (cases.filter(F.col("created_date") <= F.lit(as_of))
              .select("case_id", "account_id", "created_date").distinct())
    newest = (opened.filter(F.col("account_id").isNotNull()).groupBy("account_id", F.col("created_date").alias("day"))
              .agg(F.max("case_id").alias("opened_case")))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(F.col("opened_case").isNotNull(), F.struct("opened_case", "day")), ignorenulls=True)
    owned = (_paid_days(payments, as_of).join(newest, ["account_id", "day"], "full")
             .withColumn("case", owner.over(so_far)).filter(F.col("paid").isNotNull() & F.col("case").isNotNull()))
    since = (_month_number("day") - _month_number("case.day")).alias("months_since")
    per_case = (owned.groupBy("case.opened_case", F.trunc("case.day", "month").alias("opened_month"), since)
                .agg(F.sum("paid").alias("paid")))
    first = F.min("months_since").over(Window.partitionBy("opened_case"))
    monthly = (per_case.withColumn("is_first", F.col("months_since") == first)
               .groupBy("opened_month", "months_since")
               .agg(F.sum("paid").alias("paid"), F.count_if("is_first").alias("started")))
    last = as_of.year * 12 + as_of.month
    curve = Window.partitionBy("opened_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    return (opened.groupBy(F.trunc("created_date", "month").alias("opened_month"))
            .agg(F.count(F.lit(1)).alias("cases"))
            .withColumn("months_since", F.explode(F.sequence(F.lit(0), F.lit(last) - _month_number("opened_month"))))
            .join(monthly, ["opened_month", "months_since"], "left")
            .select("opened_month", F.col("months_since").cast(IntegerType()).alias("months_since"), "cases",
                    F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("collected"),
                    F.coalesce(F.sum("paid").over(curve), F.lit(0)).cast(MONEY_SUM).alias("collected_so_far"),
                    F.coalesce(F.sum("started").over(curve), F.lit(0)).cast(LongType()).alias("paying_cases")))


def promise_reminders(promises: DataFrame, payments: DataFrame, users: DataFrame, accounts: DataFrame,
                      customers: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Open promises due within ``days``, with what the account has paid since each was made."""
    due = promises.filter(F.col("kept_flag").isNull() & (F.col("created_date") <= F.lit(as_of))
                          & F.col("promise_date").between(F.lit(as_of), F.lit(as_of + dt.timedelta(days))))
    made = due.select("account_id", F.col("created_date").alias("day")).distinct()
    paid = _paid_days(payments, as_of).join(made.select("account_id").distinct(), "account_id", "left_semi")
    onwards = Window.partitionBy("account_id").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    since = (paid.join(made.withColumn("asked", F.lit(True)), ["account_id", "day"], "full")
             .withColumn("paid_since", F.sum("paid").over(onwards)).filter("asked")
             .select("account_id", F.col("day").alias("created_date"), "paid_since"))
    collectors = users.select(F.col("id").alias("collector_id"), full_name("first_name", "last_name").alias("collector"))
    owners = accounts.select("account_id", "customer_id").join(
        customers.select("customer_id", full_name("first_name", "last_name").alias("customer_name")), "customer_id")
    return (due.join(since, ["account_id", "created_date"], "left").join(collectors, "collector_id", "left")
            .join(owners, "account_id", "left")
            .select("collector_id", F.coalesce("collector", F.lit(UNASSIGNED)).alias("collector_name"), "ptp_id",
                    "account_id", "customer_name", "promise_date",
                    F.datediff("promise_date", F.lit(as_of)).alias("days_left"),
                    F.coalesce("paid_since", F.lit(0)).cast(MONEY_SUM).alias("paid_since"))
            .orderBy(F.col("collector_id").asc_nulls_last(), "promise_date", "ptp_id"))


def reconcile_cases(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Where open cases and their accounts disagree, and overdue accounts without an open case."""
    open_cases = cases.filter(F.col("case_status").isin(*OPEN_CASES)).select(
        "account_id", "case_id", F.col("customer_id").alias("case_customer"), F.col("total_outstanding").alias("case_amount"))
    counted = open_cases.groupBy("account_id").agg((F.min("case_id") != F.max("case_id")).alias("several"))
    known = accounts.select("account_id", "customer_id", "account_status", F.col("outstanding_amount").alias("account_amount"))
    known = known.join(counted, "account_id", "left")
    idle = known.filter((F.col("account_status") == DELINQUENT) & F.col("several").isNull()).select(
        "account_id", F.lit(None).cast(LongType()).alias("case_id"), F.lit("no_open_case").alias("finding"),
        "account_amount", F.lit(None).cast("decimal(18,2)").alias("case_amount"))
    findings = F.array_compact(F.array(
        F.when(~F.col("account_status").eqNullSafe(F.lit(DELINQUENT)), "not_delinquent"),
        F.when(F.col("several"), "several_open"),
        F.when(~F.col("customer_id").eqNullSafe(F.col("case_customer")), "other_customer"),
        F.when(~F.col("account_amount").eqNullSafe(F.col("case_amount")), "amount_differs")))
    return idle.unionByName(open_cases.join(known, "account_id").select(
        "account_id", "case_id", F.explode(findings).alias("finding"), "account_amount", "case_amount"))
