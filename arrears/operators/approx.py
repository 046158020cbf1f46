"""Approximate distinct counts for whole-history dashboards.

Exact distinct counts shuffle every (group, value) pair. These reports use
HyperLogLog sketches (``hll_sketch_agg``), which combine map-side and
merge in fixed memory per group, so the shuffle carries one small sketch
per group and task. With ``lg_k = 14`` the sketch keeps exact coupon lists
for small groups (exact counts well beyond 20) and a relative standard
error of about 0.8% for large ones; sketches can be stored and merged
later with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from arrears.operators.ledger import completed_rows
from arrears.sources.tables import drop_copies

LG_K = 14


def approx_distinct(column: str, lg_k: int = LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def monthly_unique_customers(ledger: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per branch, year and month of completed rows: exact row count and
    estimated distinct customers."""
    return (completed_rows(ledger)
            .groupBy("branch_id", F.year("transaction_date").cast(IntegerType()).alias("year"),
                     F.month("transaction_date").cast(IntegerType()).alias("month"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 approx_distinct("customer_id", lg_k).alias("unique_customers_est")))


def ledger_summary_estimate(ledger: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """One row over all completed rows: exact count and total, estimated
    distinct customers, branches and collectors."""
    return completed_rows(ledger).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_collected"),
        approx_distinct("customer_id", lg_k).alias("unique_customers_est"),
        approx_distinct("branch_id", lg_k).alias("active_branches_est"),
        approx_distinct("collector_id", lg_k).alias("active_collectors_est"))


def daily_paying_accounts(payments: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per payment date over all payments (any status, each id once): exact
    payment count and total, estimated distinct paying accounts.

    Copies of a payment share its date, so de-duplicating on (date, id)
    lets the later grouping by date reuse nothing but a small partial
    aggregate per task.
    """
    rows = drop_copies(payments.select("payment_date", "transaction_id", "account_id",
                                       "payment_amount"), "transaction_id")
    return rows.groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("collected"),
        approx_distinct("account_id", lg_k).alias("accounts_est"))


def monthly_customer_sketches(ledger: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per branch and month of completed rows: the exact row count and a
    HyperLogLog sketch of the paying customers, for storing once and
    merging into any longer period later."""
    return (completed_rows(ledger)
            .groupBy("branch_id", F.year("transaction_date").cast(IntegerType()).alias("year"),
                     F.month("transaction_date").cast(IntegerType()).alias("month"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.hll_sketch_agg(F.col("customer_id"), lg_k).alias("customers_sketch")))


def quarterly_unique_customers(sketches: DataFrame) -> DataFrame:
    """Roll monthly sketches up to quarters: exact counts add up, customer
    sketches are unioned (a customer paying in two months counts once)."""
    quarter = (F.call_function("div", F.col("month") - 1, F.lit(3)) + 1).cast(IntegerType())
    return (sketches.groupBy("branch_id", "year", quarter.alias("quarter"))
            .agg(F.sum("transaction_count").alias("transaction_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("customers_sketch"))
                 .alias("unique_customers_est")))
