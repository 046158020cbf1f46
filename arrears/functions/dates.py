"""Date and time expressions: literals, period starts, labels and aging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

PERIOD_UNITS = {"daily": "day", "weekly": "week", "monthly": "month"}
# Stands for a missing day; later than any day that a timestamp can hold.
NO_DAY = 2**31 - 1


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal. Built from text so no time zone is
    applied; constant-folded, so comparisons still reach the Parquet scan."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast(TimestampNTZType())


def day_bounds(day: dt.date) -> tuple[Column, Column]:
    """Half-open bounds [day, day + 1) as zone-free timestamp literals."""
    return ts_literal(day), ts_literal(day + dt.timedelta(days=1))


def day_number(ts: Column | str) -> Column:
    """The day of ``ts`` as a number to group, join and order by. It is never
    NULL: without a time it is a day after all others."""
    return F.coalesce(F.unix_date(F.to_date(ts)), F.lit(NO_DAY))


def period_start(ts: Column | str, period: str) -> Column:
    """First day of the period holding ``ts``: the date itself (daily), the
    Monday of its week (weekly) or the first of its month (monthly)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(ts)
    if period == "daily":
        return day
    if period == "weekly":
        return F.trunc(day, "week")
    if period == "monthly":
        return F.trunc(day, "month")
    raise ValueError(f"period must be daily, weekly or monthly, not {period!r}")


def week_of_year_label(day: Column) -> Column:
    """``YYYY-WW`` where week WW counts 7-day blocks from 1 January."""
    week = F.call_function("div", F.dayofyear(day) - 1, F.lit(7)) + 1
    return F.format_string("%d-%02d", F.year(day), week)


# Aging buckets by days past due, in report order. Anything else (NULL,
# negative or above 180) falls into the last bucket.
DPD_BUCKETS = [("Current", 0, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90),
               ("91-180", 91, 180)]
OVERFLOW_BUCKET = "180+"


def dpd_bucket(dpd: Column | str) -> Column:
    """Aging label derived from ``dpd`` (never from a stored label)."""
    dpd = F.col(dpd) if isinstance(dpd, str) else dpd
    expr = None
    for label, low, high in DPD_BUCKETS:
        cond = dpd.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OVERFLOW_BUCKET))


def dpd_bucket_order(bucket: Column | str) -> Column:
    """Position 1-6 of an aging label in report order."""
    bucket = F.col(bucket) if isinstance(bucket, str) else bucket
    expr = None
    for pos, (label, _, _) in enumerate(DPD_BUCKETS, start=1):
        cond = bucket == F.lit(label)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(len(DPD_BUCKETS) + 1))
