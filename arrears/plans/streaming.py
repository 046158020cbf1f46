"""Streaming jobs: run each feed until it has caught up, then return the
maintained table. Passing the same ``out_dir`` again resumes from the
checkpoint there; by default each run starts a fresh folder.
``partition_unit`` ("month" or "day") sets the partition grain of the
maintained tables; choose "day" when a month of history is large."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from arrears.sources import SCHEMAS, read_table
from arrears.sources.sinks import run_path
from arrears.streaming import feeds


def stream_activity_feed(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None,
                         partition_unit: str = "month") -> DataFrame:
    """Append-only activity table fed by the activity stream, each id once."""
    out = out_dir or run_path(spark, "streams", "activity_feed")
    table = feeds.ingest_activities(spark, feeds.table_stream(spark, data_dir,
                                                              "collection_activities"), out,
                                    partition_unit)
    return spark.read.parquet(table).select(*SCHEMAS["collection_activities"].fieldNames())


def stream_daily_activity_counts(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None,
                                 partition_unit: str = "month") -> DataFrame:
    """Running per-day, per-collector activity counts by type."""
    out = out_dir or run_path(spark, "streams", "activity_counts")
    table = feeds.stream_activity_counts(
        spark, feeds.table_stream(spark, data_dir, "collection_activities"), out,
        partition_unit)
    return spark.read.parquet(table).select(
        F.col("activity_date").cast("date"), F.col("collector_id").cast(LongType()),
        "activity_type", F.col("activities").cast(LongType()))


def stream_payment_daily_totals(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None,
                                partition_unit: str = "month") -> DataFrame:
    """Running daily totals of completed payments."""
    out = out_dir or run_path(spark, "streams", "payment_totals")
    table = feeds.stream_payment_totals(
        spark, feeds.table_stream(spark, data_dir, "payment_transactions"), out, partition_unit)
    return spark.read.parquet(table).select(
        F.col("payment_date").cast("date"), F.col("payments").cast(LongType()),
        F.col("collected").cast(DecimalType(28, 2)), F.col("accounts").cast(LongType()))


def stream_branch_daily_collections(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None,
                                    partition_unit: str = "month") -> DataFrame:
    """Running per-branch daily collected amounts from the ledger stream."""
    out = out_dir or run_path(spark, "streams", "branch_collections")
    table = feeds.stream_branch_collections(
        spark, feeds.table_stream(spark, data_dir, "collection_transactions"), out,
        partition_unit)
    return spark.read.parquet(table).select(
        F.col("branch_id").cast(LongType()), F.col("transaction_day").cast("date"),
        F.col("transaction_count").cast(LongType()),
        F.col("total_collected").cast(DecimalType(28, 2)))


def stream_daily_report(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None, partition_unit: str = "month") -> DataFrame:
    """The daily summary row of every day, kept current from both feeds."""
    out = out_dir or run_path(spark, "streams", "daily_report")
    feed = feeds.feed_envelope(feeds.table_stream(spark, data_dir, "collection_activities"),
                               feeds.table_stream(spark, data_dir, "payment_transactions"))
    table = feeds.stream_daily_report(
        spark, feed, read_table(spark, data_dir, "collection_cases"),
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "users"),
        read_table(spark, data_dir, "finance_accounts"), out, partition_unit)
    money = DecimalType(28, 2)
    return spark.read.parquet(table).select(
        F.col("report_date").cast("date"), F.col("total_activities").cast(LongType()),
        F.col("total_payments").cast(LongType()),
        F.col("total_amount_collected").cast(money), F.col("promises_to_pay").cast(LongType()),
        F.col("total_promise_amount").cast(money))




# Reference SQL (DuckDB, tables registered as views by name) stating the
# tables the streams converge to once the whole input is consumed.

STREAM_ACTIVITY_FEED_SQL = "SELECT DISTINCT * FROM collection_activities"

STREAM_DAILY_ACTIVITY_COUNTS_SQL = """
SELECT CAST(activity_datetime AS DATE) AS activity_date, collector_id,
       CASE WHEN activity_type IS NULL OR activity_type = '' THEN 'unknown'
            ELSE activity_type END AS activity_type,
       count(DISTINCT activity_id) AS activities
FROM collection_activities GROUP BY 1, 2, 3
"""

STREAM_PAYMENT_DAILY_TOTALS_SQL = """
SELECT payment_date, count(*) AS payments,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS collected,
       count(DISTINCT account_id) AS accounts
FROM (SELECT DISTINCT * FROM payment_transactions WHERE transaction_status = 'completed')
GROUP BY 1
"""

STREAM_BRANCH_DAILY_COLLECTIONS_SQL = """
SELECT branch_id, CAST(transaction_date AS DATE) AS transaction_day,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_collected
FROM (SELECT DISTINCT * FROM collection_transactions WHERE status = 'completed')
GROUP BY 1, 2
"""

STREAM_DAILY_REPORT_SQL = """
WITH a AS (SELECT DISTINCT x.activity_id, CAST(x.activity_datetime AS DATE) AS d,
                  x.promise_amount
           FROM collection_activities x
           JOIN collection_cases k ON k.case_id = x.case_id
           JOIN customers c ON c.customer_id = k.customer_id
           JOIN users u ON u.id = x.collector_id),
p AS (SELECT DISTINCT p.transaction_id, p.payment_date AS d, p.payment_amount
      FROM payment_transactions p
      JOIN finance_accounts f ON f.account_id = p.account_id
      JOIN customers c ON c.customer_id = f.customer_id
      WHERE p.transaction_status = 'completed'),
ag AS (SELECT d, count(*) AS n, count(*) FILTER (WHERE promise_amount > 0) AS promises,
              sum(promise_amount) AS promised FROM a GROUP BY 1),
pg AS (SELECT d, count(*) AS n, sum(payment_amount) AS collected FROM p GROUP BY 1)
SELECT COALESCE(ag.d, pg.d) AS report_date, CAST(COALESCE(ag.n, 0) AS BIGINT) AS total_activities,
       CAST(COALESCE(pg.n, 0) AS BIGINT) AS total_payments,
       CAST(COALESCE(pg.collected, 0) AS DECIMAL(28,2)) AS total_amount_collected,
       CAST(COALESCE(ag.promises, 0) AS BIGINT) AS promises_to_pay,
       CAST(COALESCE(ag.promised, 0) AS DECIMAL(28,2)) AS total_promise_amount
FROM ag FULL OUTER JOIN pg ON pg.d = ag.d
"""

REFERENCE_SQL = {
    "stream_activity_feed": STREAM_ACTIVITY_FEED_SQL,
    "stream_daily_activity_counts": STREAM_DAILY_ACTIVITY_COUNTS_SQL,
    "stream_payment_daily_totals": STREAM_PAYMENT_DAILY_TOTALS_SQL,
    "stream_branch_daily_collections": STREAM_BRANCH_DAILY_COLLECTIONS_SQL,
    "stream_daily_report": STREAM_DAILY_REPORT_SQL,
}
