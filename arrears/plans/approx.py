"""Approximate distinct-count report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.operators import approx as ops
from arrears.sources import read_table


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying customers per branch and month, all years."""
    return ops.monthly_unique_customers(read_table(spark, data_dir, "collection_transactions"))


def approx_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history ledger summary with estimated distinct counts."""
    return ops.ledger_summary_estimate(read_table(spark, data_dir, "collection_transactions"))


def approx_daily_paying_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying accounts per day over all payments."""
    return ops.daily_paying_accounts(read_table(spark, data_dir, "payment_transactions"))


def approx_quarterly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying customers per branch and quarter.

    Merged from one customer sketch per branch and month, so the ledger is
    read once and its customers are never shuffled.
    """
    ledger = read_table(spark, data_dir, "collection_transactions")
    return ops.quarterly_unique_customers(ops.monthly_customer_sketches(ledger))
