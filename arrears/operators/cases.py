"""Case and activity reports: the daily report, the case worklist and
account detail.

Activities and payments are filtered to the day or range first, then
de-duplicated by id, then joined; so the day filter reaches the scan and
the shuffles carry only the day's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from arrears.functions import case_number, day_bounds, day_number, full_name, sar_text
from arrears.sources.tables import drop_copies

COMPLETED = "completed"
MONEY_SUM = DecimalType(28, 2)
STATUS_ALIASES = {"Active": ["new", "in_progress"], "Closed": ["resolved", "closed"]}
UNASSIGNED = "Unassigned"
UNKNOWN_COLLECTOR = "Unknown"


def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _collector_filter(collector: int | str | None) -> int | None:
    if collector is None or str(collector) == "all":
        return None
    return int(collector)


def day_activities(activities: DataFrame, cases: DataFrame, customers: DataFrame,
                   users: DataFrame, start: dt.date, end: dt.date | None = None,
                   collector: int | str | None = None) -> DataFrame:
    """Activities on days [start, end] (half-open days, so 23:59:59.5
    counts) whose case, case customer and collector user all exist."""
    low, _ = day_bounds(start)
    _, high = day_bounds(end or start)
    rows = activities.filter((F.col("activity_datetime") >= low)
                             & (F.col("activity_datetime") < high))
    who = _collector_filter(collector)
    if who is not None:
        rows = rows.filter(F.col("collector_id") == F.lit(who))
    rows = drop_copies(rows.select("activity_id", "case_id", "collector_id", "activity_type",
                                   "activity_result", "activity_datetime", "promise_amount",
                                   "notes"), "activity_id")
    case_customers = cases.select("case_id", "customer_id")
    names = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"),
        full_name("first_name_ar", "last_name_ar").alias("customer_name_ar"))
    collectors = users.select(F.col("id").alias("collector_id"),
                              full_name("first_name", "last_name").alias("collector_name"))
    return (rows.join(case_customers, "case_id", "inner")
            .join(names, "customer_id", "inner")
            .join(collectors, "collector_id", "inner")
            .select("activity_id", "activity_type", "activity_result", "activity_datetime",
                    "customer_name", "customer_name_ar", "collector_name", "promise_amount",
                    "notes"))


def day_payments(payments: DataFrame, accounts: DataFrame, customers: DataFrame,
                 start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Completed payments dated within [start, end] whose account and the
    account's customer exist, with the amount as riyal text."""
    rows = (payments.filter((F.col("payment_date") >= F.lit(start))
                            & (F.col("payment_date") <= F.lit(end or start))
                            & (F.col("transaction_status") == COMPLETED))
            .select("transaction_id", "account_id", "payment_date", "payment_amount",
                    "payment_method", "receipt_number")
            .transform(lambda df: drop_copies(df, "transaction_id")))
    names = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"),
        full_name("first_name_ar", "last_name_ar").alias("customer_name_ar"))
    return (rows.join(accounts.select("account_id", "customer_id"), "account_id", "inner")
            .join(names, "customer_id", "inner")
            .select("transaction_id", "payment_date", "payment_amount",
                    sar_text("payment_amount").alias("amount_formatted"), "payment_method",
                    "customer_name", "customer_name_ar", "receipt_number"))


def _activity_day_totals(acts: DataFrame) -> DataFrame:
    return acts.groupBy(F.to_date("activity_datetime").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.count(F.when(F.col("promise_amount") > 0, 1)).alias("promises_to_pay"),
        F.sum("promise_amount").alias("total_promise_amount"))


def _payment_day_totals(pays: DataFrame) -> DataFrame:
    return pays.groupBy(F.col("payment_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.sum("payment_amount").alias("total_amount_collected"))


def daily_summary_range(activities: DataFrame, cases: DataFrame, customers: DataFrame,
                        users: DataFrame, payments: DataFrame, accounts: DataFrame,
                        start: dt.date, end: dt.date,
                        collector: int | str | None = None) -> DataFrame:
    """The daily report's zero-filled summary row for every day of a range.

    The collector filter applies to activities only; payments are the
    day's completed payments of everybody.
    """
    acts = day_activities(activities, cases, customers, users, start, end, collector)
    pays = day_payments(payments, accounts, customers, start, end)
    return summary_rows(acts, pays, start, end)


def summary_rows(acts: DataFrame, pays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Zero-filled daily summary rows for [start, end] from already selected
    day activities (:func:`day_activities`) and payments (:func:`day_payments`)."""
    spine = pays.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("report_date"))
    joined = (spine.join(_activity_day_totals(acts), "report_date", "left")
              .join(_payment_day_totals(pays), "report_date", "left"))
    return joined.select(
        "report_date",
        F.coalesce("total_activities", F.lit(0)).cast(LongType()).alias("total_activities"),
        F.coalesce("total_payments", F.lit(0)).cast(LongType()).alias("total_payments"),
        F.coalesce(F.col("total_amount_collected"), _zero()).alias("total_amount_collected"),
        F.coalesce("promises_to_pay", F.lit(0)).cast(LongType()).alias("promises_to_pay"),
        F.coalesce(F.col("total_promise_amount"), _zero()).alias("total_promise_amount"))


def daily_summary(activities: DataFrame, cases: DataFrame, customers: DataFrame,
                  users: DataFrame, payments: DataFrame, accounts: DataFrame, day: dt.date,
                  collector: int | str | None = None) -> DataFrame:
    """One zero-filled summary row for a day, labelled with the collector
    (or ``all``) and with both amounts also as riyal text."""
    acts = day_activities(activities, cases, customers, users, day, day, collector)
    pays = day_payments(payments, accounts, customers, day, day)
    return labelled_summary(acts, pays, day, collector)


def labelled_summary(acts: DataFrame, pays: DataFrame, day: dt.date,
                     collector: int | str | None = None) -> DataFrame:
    """The daily summary row from already selected day activities and
    payments, labelled with the collector (or ``all``)."""
    who = _collector_filter(collector)
    label = "all" if who is None else str(who)
    row = summary_rows(acts, pays, day, day)
    return row.select(
        "report_date", F.lit(label).alias("collector"), "total_activities", "total_payments",
        "total_amount_collected", "promises_to_pay", "total_promise_amount",
        sar_text("total_amount_collected").alias("total_amount_formatted"),
        sar_text("total_promise_amount").alias("total_promise_formatted"))


def or_unknown(value: Column) -> Column:
    return F.when(value.isNull() | (value == ""), F.lit("unknown")).otherwise(value)


def daily_breakdown(day_acts: DataFrame, day_pays: DataFrame) -> DataFrame:
    """Counts of the day's activities by type and by result, and of its
    payments by method; NULL or empty values count as ``unknown``."""
    acts = day_acts.select(F.expr("stack(2, 'activity_type', activity_type, "
                                  "'activity_result', activity_result) as (dimension, value)"))
    pays = day_pays.select(F.lit("payment_method").alias("dimension"),
                           F.col("payment_method").alias("value"))
    return (acts.unionByName(pays)
            .groupBy("dimension", or_unknown(F.col("value")).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("dimension", F.col("count").desc(), "value"))


# ---------------------------------------------------------------- worklist

def status_filter(status: str | None) -> Column | None:
    """Status alias: ``Active`` and ``Closed`` name two stored statuses each,
    ``all`` (or nothing) means no filter, anything else is lower-cased and
    matched exactly."""
    if status is None or status == "all":
        return None
    if status in STATUS_ALIASES:
        return F.col("case_status").isin(STATUS_ALIASES[status])
    return F.col("case_status") == F.lit(status.lower())


def search_filter(term: str | None) -> Column | None:
    """Case-insensitive substring match over the customer's four name
    columns and national id; ``%`` and ``_`` in the term are wildcards."""
    if not term:
        return None
    pattern = f"%{term}%"
    cond = None
    for name in ("first_name", "last_name", "first_name_ar", "last_name_ar", "national_id"):
        hit = F.coalesce(F.col(name).ilike(pattern), F.lit(False))
        cond = hit if cond is None else cond | hit
    return cond


def worklist_matches(cases: DataFrame, customers: DataFrame, accounts: DataFrame,
                     status: str | None = None, search: str | None = None) -> DataFrame:
    """Cases whose customer and account exist, with the customer and account
    columns the worklist shows, after the status and search filters."""
    rows = cases
    cond = status_filter(status)
    if cond is not None:
        rows = rows.filter(cond)
    rows = rows.join(customers.select("customer_id", "first_name", "last_name", "first_name_ar",
                                      "last_name_ar", "national_id", "risk_category"),
                     "customer_id", "inner")
    rows = rows.join(accounts.select("account_id", "product_type", "dpd", "bucket"),
                     "account_id", "inner")
    cond = search_filter(search)
    return rows if cond is None else rows.filter(cond)


def case_worklist(cases: DataFrame, customers: DataFrame, accounts: DataFrame, users: DataFrame,
                  as_of: dt.date, status: str | None = "all",
                  search: str | None = None) -> DataFrame:
    """The worklist: each matching case with customer, account, assigned
    collector (or ``Unassigned``) and days since the last payment."""
    rows = worklist_matches(cases, customers, accounts, status, search)
    collectors = users.select(F.col("id").alias("assigned_collector_id"),
                              full_name("first_name", "last_name").alias("collector_name"))
    rows = rows.join(collectors, "assigned_collector_id", "left")
    return rows.select(
        "case_id", case_number("case_id").alias("case_number"),
        full_name("first_name", "last_name").alias("customer_name"), "national_id",
        "risk_category", "product_type",
        F.coalesce("dpd", F.lit(0)).cast(IntegerType()).alias("dpd"), "bucket", "case_status",
        "priority_level", "total_outstanding",
        sar_text("total_outstanding").alias("outstanding_formatted"), "created_date",
        "last_payment_date", "last_contact_date", "next_action_date",
        F.coalesce("collector_name", F.lit(UNASSIGNED)).alias("assigned_collector"),
        days_since("last_payment_date", as_of).alias("days_overdue"))


def days_since(column: str, as_of: dt.date) -> Column:
    """Whole days from ``column`` to ``as_of``; 0 if NULL, negative if later."""
    return F.coalesce(F.datediff(F.lit(as_of), F.col(column)), F.lit(0)).cast(IntegerType())


def sort_keys(sort_by: str, sort_order: str, columns: list[str]) -> list[Column]:
    """Sort by a column, NULLs last, then by case id; any order but ``asc`` is descending."""
    if sort_by not in columns:
        raise ValueError(f"unknown sort column {sort_by!r}")
    key = F.col(sort_by)
    key = key.asc_nulls_last() if sort_order == "asc" else key.desc_nulls_last()
    return [key, F.col("case_id").asc()]


def page_of(rows: DataFrame, sort_by: str = "created_date", sort_order: str = "desc",
            page: int = 1, limit: int = 20) -> DataFrame:
    """One page of ``rows`` in the requested order (ties by case id), with
    ``page_rank`` 1..limit.

    Planned as a distributed top-(offset + limit) followed by an offset,
    so no task ever sorts all matches; the numbering window sees at most
    ``limit`` rows.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    order = sort_keys(sort_by, sort_order, rows.columns)
    offset = (page - 1) * limit
    kept = rows.orderBy(*order).limit(offset + limit).offset(offset)
    return kept.withColumn("page_rank",
                           F.row_number().over(Window.orderBy(*order)).cast(IntegerType()))


def worklist_page(cases: DataFrame, customers: DataFrame, accounts: DataFrame,
                  status: str | None = "all", search: str | None = None,
                  sort_by: str = "created_date", sort_order: str = "desc", page: int = 1,
                  limit: int = 20) -> DataFrame:
    """One page of the worklist sorted by any case column."""
    rows = worklist_matches(cases, customers, accounts, status, search)
    return page_of(rows, sort_by, sort_order, page, limit)


def worklist_summary(matches: DataFrame | None, limit: int = 20,
                     page_rows: DataFrame | None = None, total_cases: int | None = None) -> DataFrame:
    """Per case status: cases and summed outstanding, with the total match
    count and page count on every row.

    The status rows cover all matches, or only ``page_rows`` when given
    (the legacy per-page figures); the totals always cover all matches.
    Where ``total_cases`` is known, the matches aren't needed for a page.
    """
    scope = matches if page_rows is None else page_rows
    per_status = scope.groupBy("case_status").agg(
        F.count(F.lit(1)).alias("status_cases"),
        F.sum("total_outstanding").alias("status_outstanding"))
    if page_rows is None:
        # The status rows partition all matches: their sum is the total, over
        # a handful of aggregated rows, with no second pass over the cases.
        total = F.sum("status_cases").over(Window.partitionBy())
    elif total_cases is not None:
        total = F.lit(total_cases)
    else:
        total = matches.agg(F.count(F.lit(1))).scalar()
    return (per_status.withColumn("total_cases", total.cast(LongType()))
            .select("case_status", "status_cases", "status_outstanding", "total_cases",
                    F.ceil(F.col("total_cases") / F.lit(limit)).cast(LongType())
                    .alias("total_pages")))


def accounts_worklist(page_rows: DataFrame, total_cases: int, page: int = 1,
                      limit: int = 20) -> DataFrame:
    """The worklist entry point: the rows of one page with the paging summary
    (match count, page count, next and previous page flags) on each row."""
    pages = -(-total_cases // limit)
    return page_rows.select(
        "page_rank", "case_id", case_number("case_id").alias("case_number"), "created_date",
        "case_status", "total_outstanding", F.lit(total_cases).cast(LongType()).alias("total_cases"),
        F.lit(pages).cast(LongType()).alias("total_pages"), F.lit(page < pages).alias("has_next_page"),
        F.lit(page > 1).alias("has_prev_page")).orderBy("page_rank")


# ---------------------------------------------------------------- detail

def recent_payments(payments: DataFrame, accounts: DataFrame, n: int = 10,
                    account_ids: list[int] | None = None) -> DataFrame:
    """The latest ``n`` payments of every account (any status), newest
    first, ties by lower transaction id.

    The per-account top ``n`` is taken first, with ``dense_rank`` so that
    copies of one payment share a rank: planned as a window group limit,
    every task keeps at most ``n`` distinct payments per account before the
    shuffle, so an account with a very large share of payments still sends
    only a few rows per task. Copies are then dropped and accounts that do
    not exist are left out (a per-account condition, so it commutes with
    the per-account top ``n``).
    """
    rows = payments.select("transaction_id", "account_id", "payment_date", "payment_amount",
                           "transaction_status", "payment_method")
    known = accounts.select("account_id")
    if account_ids is not None:
        rows = rows.filter(F.col("account_id").isin(account_ids))
        known = known.filter(F.col("account_id").isin(account_ids))
    window = Window.partitionBy("account_id").orderBy(F.col("payment_date").desc_nulls_last(),
                                                      F.col("transaction_id").asc())
    top = (rows.withColumn("rank", F.dense_rank().over(window))
           .filter(F.col("rank") <= n)
           .transform(lambda df: drop_copies(df, "transaction_id"))
           .join(known, "account_id", "left_semi"))
    return top.select("account_id", F.col("rank").cast(IntegerType()), "transaction_id",
                      "payment_date", "payment_amount", "transaction_status", "payment_method",
                      sar_text("payment_amount").alias("amount_formatted"))


def case_activities(cases: DataFrame, activities: DataFrame, users: DataFrame) -> DataFrame:
    """Every case's activity history in time order (``seq`` 1, 2, ...),
    each with its collector's name or ``Unknown``. Activities without a time come last.

    Kept as rows keyed by case rather than one array per case. The
    numbering is split so that no task holds a whole case: rows are counted
    per case and day, a running total over each case's days (one row per
    day) gives every day its offset, and rows are numbered within their
    (case, day) and shifted by that offset.
    """
    known = cases.select("case_id")
    rows = (drop_copies(activities.select("case_id", "activity_id", "activity_datetime",
                                          "activity_type", "activity_result", "promise_amount",
                                          "promise_date", "notes", "collector_id"),
                        "activity_id")
            .withColumn("_day", day_number("activity_datetime")))
    # Day counts come from three narrow columns (distinct ids), not from the
    # wide de-duplicated rows. Only known cases have them, so joining them also
    # leaves out the activities of other cases. The known cases come by an inner join,
    # since through a semi join a filter on them wouldn't reach the scan of the wide
    # rows; the count of distinct ids is right even if a case is listed twice.
    earlier_days = Window.partitionBy("case_id").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    day_counts = (activities.select("case_id", "activity_id",
                                    day_number("activity_datetime").alias("_day"))
                  .join(known, "case_id", "inner")
                  .groupBy("case_id", "_day")
                  .agg(F.count_distinct("activity_id").alias("_n")))
    offsets = day_counts.select(
        "case_id", "_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_offset"))
    # Numbering and join share their keys, so one shuffle of the wide rows serves both.
    within_day = Window.partitionBy("case_id", "_day").orderBy("activity_datetime",
                                                               "activity_id")
    numbered = (rows.withColumn("_place", F.row_number().over(within_day))
                .join(offsets, ["case_id", "_day"], "inner")
                .withColumn("seq", (F.col("_offset") + F.col("_place")).cast(IntegerType())))
    names = users.select(F.col("id").alias("collector_id"),
                         full_name("first_name", "last_name").alias("collector_name"))
    return (numbered.join(names, "collector_id", "left")
            .select("case_id", "seq", "activity_id", "activity_datetime", "activity_type",
                    "activity_result", "promise_amount", "promise_date", "notes",
                    F.coalesce("collector_name", F.lit(UNKNOWN_COLLECTOR))
                    .alias("collector_name")))


def account_detail(cases: DataFrame, customers: DataFrame, accounts: DataFrame,
                   users: DataFrame, activities: DataFrame, payments: DataFrame,
                   as_of: dt.date, case_ids: list[int] | None = None,
                   n_payments: int = 10) -> DataFrame:
    """Per case (whose customer and account exist): names, days since last
    payment, activity count, and the size and newest date of the account's
    latest-payments list (at most ``n_payments``)."""
    rows = cases
    if case_ids is not None:
        rows = rows.filter(F.col("case_id").isin(case_ids))
    names = customers.select("customer_id",
                             full_name("first_name", "last_name").alias("customer_name"))
    collectors = users.select(F.col("id").alias("assigned_collector_id"),
                              full_name("first_name", "last_name").alias("collector_name"))
    acts = (activities.select("case_id", "activity_id")
            .groupBy("case_id").agg(F.count_distinct("activity_id").alias("activity_count")))
    pays = (drop_copies(payments.select("account_id", "transaction_id", "payment_date"),
                        "transaction_id")
            .groupBy("account_id")
            .agg(F.least(F.count(F.lit(1)), F.lit(n_payments)).alias("payment_count"),
                 F.max("payment_date").alias("latest_payment_date")))
    # Both joins by account follow each other, and the names come last, so the cases
    # are dealt out once per key and the names aren't sent along.
    return (rows.select("case_id", "customer_id", "account_id", "assigned_collector_id",
                        "last_payment_date")
            .join(accounts.select("account_id"), "account_id", "inner")
            .join(pays, "account_id", "left").join(acts, "case_id", "left")
            .join(names, "customer_id", "inner").join(collectors, "assigned_collector_id", "left")
            .select("case_id", "customer_name", "account_id",
                    F.coalesce("collector_name", F.lit(UNASSIGNED)).alias("collector_name"),
                    days_since("last_payment_date", as_of).alias("days_overdue"),
                    F.coalesce("activity_count", F.lit(0)).cast(LongType())
                    .alias("activity_count"),
                    F.coalesce("payment_count", F.lit(0)).cast(LongType())
                    .alias("payment_count"),
                    "latest_payment_date"))


def case_profiles(cases: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each case (whose customer and account exist) with all fields of its customer and account.

    ``customer`` adds the full names in both scripts, ``account`` the amounts as riyal text.
    Such texts are made after the joins, so that the shuffles carry stored columns only.
    """
    joined = (cases.join(customers.select("customer_id", F.struct(*customers.columns).alias("customer")),
                         "customer_id")
              .join(accounts.select("account_id", F.struct(*accounts.columns).alias("account")),
                    "account_id"))
    customer = F.struct("customer.*",
                        full_name("customer.first_name", "customer.last_name").alias("name"),
                        full_name("customer.first_name_ar", "customer.last_name_ar").alias("name_ar"))
    account = F.struct("account.*",
                       sar_text("account.outstanding_amount").alias("outstanding_formatted"),
                       sar_text("account.monthly_installment").alias("installment_formatted"))
    return joined.select(*joined.drop("customer", "account").columns,
                         case_number("case_id").alias("case_number"),
                         sar_text("total_outstanding").alias("total_outstanding_formatted"),
                         customer.alias("customer"), account.alias("account"))


def collector_activity_history(activities: DataFrame, users: DataFrame) -> DataFrame:
    """Per collector and activity day over the whole history: activities,
    visits, promises obtained and promised amount.

    Aggregated per (collector, day) before meeting the users table, so the
    automated dialer's share of rows is combined map-side and the join
    sees one row per collector-day.
    """
    rows = (activities.filter(F.col("collector_id").isNotNull())
            .select("activity_id", "collector_id", F.to_date("activity_datetime")
                    .alias("activity_date"), "activity_type", "promise_amount")
            .transform(lambda df: drop_copies(df, "activity_id")))
    daily = rows.groupBy("collector_id", "activity_date").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count(F.when(F.col("activity_type") == "Visit", 1)).alias("visits"),
        F.count(F.when(F.col("promise_amount") > 0, 1)).alias("promises_to_pay"),
        F.coalesce(F.sum("promise_amount"), _zero()).alias("total_promise_amount"))
    known = users.select(F.col("id").alias("collector_id"))
    return daily.join(known, "collector_id", "left_semi")


def latest_payment_lists(recent: DataFrame) -> DataFrame:
    """Nest :func:`recent_payments` rows into one array per account, newest
    first. Each list holds at most ``n`` entries, so no group grows with
    the data."""
    item = F.struct("rank", "transaction_id", "payment_date", "payment_amount",
                    "amount_formatted", "transaction_status", "payment_method")
    return recent.groupBy("account_id").agg(
        F.array_sort(F.collect_list(item)).alias("payments"))


def breakdown_maps(breakdown: DataFrame) -> DataFrame:
    """The daily breakdown as one row of value-to-count maps, one map per
    dimension, built from the aggregated breakdown rows (one entry per
    distinct value)."""
    return (breakdown.groupBy("dimension")
            .agg(F.map_from_entries(F.collect_list(F.struct("value", "count"))).alias("counts"))
            .groupBy().pivot("dimension", ["activity_type", "activity_result", "payment_method"])
            .agg(F.first("counts")))
