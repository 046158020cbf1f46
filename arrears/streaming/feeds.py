"""Streaming ingestion and running totals over the collections feeds."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from arrears.sources.schemas import SCHEMAS
from arrears.sources.sinks import (append_new_keys, in_partitions, is_directory, path_exists,
                                   replace_partitions)
from arrears.sources.tables import table_path

MONEY_SUM = DecimalType(28, 2)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its Parquet files, in file order.

    A table stored as a folder streams its files as they arrive; a table
    stored as a single file is read through a one-file glob. A micro-batch
    takes every file that has arrived: it reads again the stored partitions
    it touches, so a backlog taken in pieces would read them once per piece.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", data_dir).parquet(path[:-1] + "[" + path[-1] + "]")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, interval: str | None = None):
    """Process everything available now, in micro-batches, then stop.

    With ``interval`` (for example ``"1 minute"``) the query keeps running
    on a processing-time trigger instead and is returned for the caller to
    manage; the same checkpoint makes either mode resume where the other
    stopped.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def activity_day(df: DataFrame) -> DataFrame:
    return df.withColumn("activity_date", F.to_date("activity_datetime"))


PARTITION_UNITS = ("month", "day")


def with_part(df: DataFrame, day: str, unit: str = "month") -> DataFrame:
    """Add ``part``, the partition of the stream tables: a micro-batch
    appends to and recomputes only the partitions it touches. Month
    partitions keep the file count low for moderate volumes; at high volume
    day partitions bound each micro-batch's re-read to the touched days."""
    if unit not in PARTITION_UNITS:
        raise ValueError(f"unit must be one of {PARTITION_UNITS}")
    part = F.trunc(F.col(day), "month") if unit == "month" else F.col(day)
    return df.withColumn("part", part)


def ingest_activities(spark: SparkSession, stream: DataFrame, out_dir: str,
                      unit: str = "month") -> str:
    """Append each new activity once to ``<out_dir>/table``, partitioned by
    the month (or day) of its activity; returns the table path."""
    table = os.path.join(out_dir, "table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(spark, table, with_part(activity_day(batch), "activity_date", unit),
                        "activity_id", "part")

    run_until_caught_up(stream, handle, os.path.join(out_dir, "checkpoint"))
    return table


def unknown_label(value: F.Column) -> F.Column:
    return F.when(value.isNull() | (value == ""), F.lit("unknown")).otherwise(value)


def activity_counts(rows: DataFrame) -> DataFrame:
    """Distinct activities per day, collector (NULL kept) and type."""
    return rows.groupBy("activity_date", "collector_id",
                        unknown_label(F.col("activity_type")).alias("activity_type")).agg(
        F.count_distinct("activity_id").alias("activities"))


def stream_activity_counts(spark: SparkSession, stream: DataFrame, out_dir: str,
                           unit: str = "month") -> str:
    """Maintain per-day, per-collector, per-type activity counts; returns the
    counts table path (partitioned by ``unit``)."""
    seen = os.path.join(out_dir, "activities")
    counts = os.path.join(out_dir, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_part(activity_day(batch), "activity_date", unit).select(
            "activity_id", "activity_date", "part", "collector_id", "activity_type")
        touched = append_new_keys(spark, seen, rows, "activity_id", "part")
        touched_rows = spark.read.parquet(seen).filter(in_partitions("part", touched))
        replace_partitions(with_part(activity_counts(touched_rows), "activity_date", unit),
                           counts, "part")

    run_until_caught_up(stream, handle, os.path.join(out_dir, "checkpoint"))
    return counts


def payment_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("payment_date").agg(
        F.count_distinct("transaction_id").alias("payments"),
        F.sum("payment_amount").alias("collected"),
        F.count_distinct("account_id").alias("accounts"))


def stream_payment_totals(spark: SparkSession, stream: DataFrame, out_dir: str,
                          unit: str = "month") -> str:
    """Maintain daily totals of completed payments; returns the totals path."""
    seen = os.path.join(out_dir, "payments")
    totals = os.path.join(out_dir, "totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_part(batch.filter(F.col("transaction_status") == "completed").select(
            "transaction_id", "payment_date", "account_id", "payment_amount"), "payment_date",
            unit)
        touched = append_new_keys(spark, seen, rows, "transaction_id", "part")
        touched_rows = spark.read.parquet(seen).filter(in_partitions("part", touched))
        replace_partitions(with_part(payment_totals(touched_rows), "payment_date", unit), totals,
                           "part")

    run_until_caught_up(stream, handle, os.path.join(out_dir, "checkpoint"))
    return totals


def branch_day_totals(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("status") == "completed").groupBy("branch_id", "transaction_day") \
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.sum("amount").alias("total_collected"))


def stream_branch_collections(spark: SparkSession, stream: DataFrame, out_dir: str,
                              unit: str = "month") -> str:
    """Maintain per-branch daily collected amounts from the ledger."""
    seen = os.path.join(out_dir, "ledger")
    totals = os.path.join(out_dir, "totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_part(batch.select("id", "branch_id", "status", "amount",
                                       F.to_date("transaction_date").alias("transaction_day")),
                         "transaction_day", unit)
        touched = append_new_keys(spark, seen, rows, "id", "part")
        touched_rows = spark.read.parquet(seen).filter(in_partitions("part", touched))
        replace_partitions(with_part(branch_day_totals(touched_rows), "transaction_day", unit),
                           totals, "part")

    run_until_caught_up(stream, handle, os.path.join(out_dir, "checkpoint"))
    return totals


def report_day_rows(acts: DataFrame, pays: DataFrame) -> DataFrame:
    """Daily summary rows from qualified activities and payments."""
    a = acts.groupBy(F.col("day").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.count(F.when(F.col("promise_amount") > 0, 1)).alias("promises_to_pay"),
        F.sum("promise_amount").alias("total_promise_amount"))
    p = pays.groupBy(F.col("day").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.sum("payment_amount").alias("total_amount_collected"))
    zero = F.lit(0).cast(MONEY_SUM)
    return a.join(p, "report_date", "full").select(
        "report_date",
        F.coalesce("total_activities", F.lit(0)).alias("total_activities"),
        F.coalesce("total_payments", F.lit(0)).alias("total_payments"),
        F.coalesce(F.col("total_amount_collected"), zero).alias("total_amount_collected"),
        F.coalesce("promises_to_pay", F.lit(0)).alias("promises_to_pay"),
        F.coalesce(F.col("total_promise_amount"), zero).alias("total_promise_amount"))


def feed_envelope(activities: DataFrame, payments: DataFrame) -> DataFrame:
    """Both feeds in one stream: kind, id, day and the fields each needs."""
    money = DecimalType(18, 2)
    acts = activities.select(
        F.lit("activity").alias("kind"), F.col("activity_id").alias("id"),
        F.to_date("activity_datetime").alias("day"), "case_id", "collector_id",
        F.lit(None).cast("bigint").alias("account_id"), "promise_amount",
        F.lit(None).cast(money).alias("payment_amount"),
        F.lit(None).cast("string").alias("transaction_status"))
    pays = payments.select(
        F.lit("payment").alias("kind"), F.col("transaction_id").alias("id"),
        F.col("payment_date").alias("day"), F.lit(None).cast("bigint").alias("case_id"),
        F.lit(None).cast("bigint").alias("collector_id"), "account_id",
        F.lit(None).cast(money).alias("promise_amount"), "payment_amount",
        "transaction_status")
    return acts.unionByName(pays)


def stream_daily_report(spark: SparkSession, feed: DataFrame, cases: DataFrame,
                        customers: DataFrame, users: DataFrame, accounts: DataFrame,
                        out_dir: str, unit: str = "month") -> str:
    """Keep the daily summary row of every touched day current while both
    feeds stream in; returns the report table path (partitioned by ``unit``).

    Activities qualify when their case, its customer and the collector
    exist; payments when completed on an account whose customer exists.
    """
    acts_path = os.path.join(out_dir, "activities")
    pays_path = os.path.join(out_dir, "payments")
    report = os.path.join(out_dir, "report")
    case_customers = cases.select("case_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi")
    known_users = users.select(F.col("id").alias("collector_id"))
    account_customers = accounts.select("account_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi")

    def handle(batch: DataFrame, batch_id: int) -> None:
        acts = with_part(batch.filter(F.col("kind") == "activity")
                          .join(case_customers.select("case_id"), "case_id", "left_semi")
                          .join(known_users, "collector_id", "left_semi")
                          .select("id", "day", "promise_amount"), "day", unit)
        pays = with_part(batch.filter((F.col("kind") == "payment")
                                       & (F.col("transaction_status") == "completed"))
                          .join(account_customers.select("account_id"), "account_id",
                                "left_semi")
                          .select("id", "day", "payment_amount"), "day", unit)
        parts = append_new_keys(spark, acts_path, acts, "id", "part") | \
            append_new_keys(spark, pays_path, pays, "id", "part")
        touched_acts = _read_if_present(spark, acts_path, "promise_amount", parts)
        touched_pays = _read_if_present(spark, pays_path, "payment_amount", parts)
        replace_partitions(with_part(report_day_rows(touched_acts, touched_pays), "report_date",
                                     unit), report, "part")

    run_until_caught_up(feed, handle, os.path.join(out_dir, "checkpoint"))
    return report


def _read_if_present(spark: SparkSession, path: str, amount: str,
                     parts: set) -> DataFrame:
    """Rows of the touched partitions from a de-duplication table, or an
    empty frame when nothing has been stored there yet."""
    if path_exists(spark, path):
        return (spark.read.parquet(path).filter(in_partitions("part", parts))
                .select("id", "day", amount))
    return spark.createDataFrame([], f"id bigint, day date, {amount} decimal(18,2)")
