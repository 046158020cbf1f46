"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from arrears.functions import (case_number, day_number, dpd_bucket, full_name, ratio_half_up,
                               sar_text, week_of_year_label)

NBSP = " "


def test_sar_text(spark):
    # Made-up amounts for the test, including NULL and negatives.
    rows = [(Decimal("0.00"),), (None,), (Decimal("-1234.50"),), (Decimal("1234567.89"),),
            (Decimal("999.99"),), (Decimal("-0.01"),)]
    df = spark.createDataFrame(rows, "amount decimal(18,2)")
    got = [r[0] for r in df.select(sar_text("amount")).collect()]
    assert got == [f"٠٫٠٠{NBSP}ر.س.", f"٠٫٠٠{NBSP}ر.س.", f"-١٬٢٣٤٫٥٠{NBSP}ر.س.",
                   f"١٬٢٣٤٬٥٦٧٫٨٩{NBSP}ر.س.", f"٩٩٩٫٩٩{NBSP}ر.س.", f"-٠٫٠١{NBSP}ر.س."]


def test_full_name_skips_null_and_blank_parts(spark):
    # Made-up names for the test.
    rows = [(" Reem ", None), (None, None), ("A", " B "), ("", "X"), ("نور", "العتيبي")]
    df = spark.createDataFrame(rows, "first string, last string")
    got = [r[0] for r in df.select(full_name("first", "last")).collect()]
    assert got == ["Reem", "", "A B", "X", "نور العتيبي"]


def test_case_number_pads_but_never_truncates(spark):
    df = spark.createDataFrame([(7,), (12345,), (1234567,)], "id bigint")
    assert [r[0] for r in df.select(case_number("id")).collect()] == [
        "CASE00007", "CASE12345", "CASE1234567"]


def test_ratio_half_up_matches_exact_decimal_rounding(spark):
    rnd = random.Random(7)
    rows = [(Decimal(rnd.randint(-10 ** 9, 10 ** 9)) / 100,
             Decimal(rnd.choice([1, -1]) * rnd.randint(1, 10 ** 7)) / 100) for _ in range(500)]
    rows += [(Decimal("1.00"), Decimal("0.00")), (Decimal("2.01"), Decimal("2.00")),
             (Decimal("-2.01"), Decimal("2.00")), (Decimal("0.05"), Decimal("1000.00"))]
    df = spark.createDataFrame(rows, "n decimal(28,2), d decimal(18,2)")
    got = df.select("n", "d", ratio_half_up(F.col("n"), F.col("d"), 2, factor=100)
                    .alias("r")).collect()
    for n, d, r in got:
        if d == 0:
            assert r is None
            continue
        q = (n * 100 / d)
        exact = (abs(n) * 100 / abs(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r == (exact if q >= 0 else -exact), (n, d, r)


def test_dpd_buckets_cover_nulls_and_negatives(spark):
    values = [None, -5, 0, 1, 30, 31, 60, 61, 90, 91, 180, 181]
    df = spark.createDataFrame([(v,) for v in values], "dpd int")
    got = [r[0] for r in df.select(dpd_bucket("dpd")).collect()]
    assert got == ["180+", "180+", "Current", "1-30", "1-30", "31-60", "31-60", "61-90",
                   "61-90", "91-180", "91-180", "180+"]


def test_week_label_counts_blocks_from_new_year(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 7), dt.date(2025, 1, 8), dt.date(2024, 12, 31),
            dt.date(2025, 10, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_of_year_label(F.col("d"))).collect()]
    assert got == ["2025-01", "2025-01", "2025-02", "2024-53", "2025-44"]


def _python_sar(amount):
    """Plain-Python statement of the riyal text format."""
    value = Decimal(0) if amount is None else amount
    text = f"{abs(value):,.2f}".translate(str.maketrans("0123456789,.", "٠١٢٣٤٥٦٧٨٩٬٫"))
    return ("-" if value < 0 else "") + text + NBSP + "ر.س."


def test_sar_text_matches_python_formatting(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=300, database=None)
    @given(st.one_of(st.none(), st.integers(min_value=-10 ** 15, max_value=10 ** 15)))
    def collect(cents):
        samples.append(None if cents is None else Decimal(cents) / 100)

    collect()
    df = spark.createDataFrame([(v,) for v in samples], "amount decimal(18,2)")
    got = [r[0] for r in df.select(sar_text("amount")).collect()]
    assert got == [_python_sar(v) for v in samples]


def test_day_number_puts_missing_times_last(spark):
    rows = [(None,), (dt.datetime(9999, 12, 31, 23, 59),), (dt.datetime(1970, 1, 2, 0, 0),),
            (dt.datetime(1969, 12, 31, 23, 59),)]
    df = spark.createDataFrame(rows, "at timestamp_ntz")
    got = [r.at for r in df.orderBy(day_number("at")).collect()]
    assert got == [rows[3][0], rows[2][0], rows[1][0], None]
    assert [r[0] for r in df.select(day_number("at")).collect()][2:] == [1, -1]
