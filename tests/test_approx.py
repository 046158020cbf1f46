"""Approximate distinct counts stay within 5% and are exact for small
groups, against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from arrears.plans import approx
from arrears.sources import read_table


def _within(est, exact):
    if exact <= 20:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_monthly_unique_customers(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = approx.approx_monthly_unique_customers(spark, data_dir)
    exact = (read_table(spark, data_dir, "collection_transactions")
             .filter(F.col("status") == "completed")
             .groupBy("branch_id", F.year("transaction_date").alias("year"),
                      F.month("transaction_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")))
    rows = got.join(exact, ["branch_id", "year", "month"]).collect()
    assert len(rows) == got.count() == exact.count()
    assert all(r.n == r.transaction_count and _within(r.unique_customers_est, r.d) for r in rows)


def test_daily_paying_accounts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = approx.approx_daily_paying_accounts(spark, data_dir)
    pays = read_table(spark, data_dir, "payment_transactions").dropDuplicates(["transaction_id"])
    exact = pays.groupBy("payment_date").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("payment_amount").alias("s"),
                                             F.count_distinct("account_id").alias("d"))
    rows = got.join(exact, "payment_date").collect()
    assert len(rows) == got.count() == exact.count()
    assert all(r.payments == r.n and r.collected == r.s and _within(r.accounts_est, r.d)
               for r in rows)


def test_ledger_summary_estimate(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    row = approx.approx_ledger_summary(spark, data_dir).collect()[0]
    rows = read_table(spark, data_dir, "collection_transactions").filter("status = 'completed'")
    exact = rows.agg(F.count(F.lit(1)), F.sum("amount"), F.count_distinct("customer_id"),
                     F.count_distinct("branch_id"), F.count_distinct("collector_id")).collect()[0]
    assert row.total_transactions == exact[0] and row.total_collected == exact[1]
    assert _within(row.unique_customers_est, exact[2])
    assert _within(row.active_branches_est, exact[3])
    assert _within(row.active_collectors_est, exact[4])


def test_quarters_merged_from_monthly_sketches(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = approx.approx_quarterly_unique_customers(spark, data_dir)
    exact = (read_table(spark, data_dir, "collection_transactions")
             .filter(F.col("status") == "completed")
             .groupBy("branch_id", F.year("transaction_date").alias("year"),
                      F.quarter("transaction_date").alias("quarter"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")))
    rows = got.join(exact, ["branch_id", "year", "quarter"]).collect()
    assert len(rows) == got.count() == exact.count()
    assert all(r.n == r.transaction_count and _within(r.unique_customers_est, r.d) for r in rows)
