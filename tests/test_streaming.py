"""Streaming jobs: final tables equal batch computations, and a stopped
job resumes without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from arrears.plans import cases as case_jobs
from arrears.plans import streaming
from arrears.sources import SCHEMAS, read_table


def _split_feed(spark, src_dir, dest_dir, table, key, parts):
    """Copy ``table`` into a folder of ``parts`` files (by key modulo) under
    ``dest_dir``; returns the file folders in delivery order."""
    df = read_table(spark, src_dir, table)
    chunks = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"chunk{i}")
        df.filter(F.col(key) % parts == i).coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def _deliver(chunk, feed_dir):
    os.makedirs(feed_dir, exist_ok=True)
    for name in sorted(os.listdir(chunk)):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(chunk, name),
                        os.path.join(feed_dir, f"{os.path.basename(chunk)}-{name}"))


def _write_files(spark, data_dir, table, *files):
    """Store ``table`` as a folder with one file per list of rows; fields left out are NULL."""
    names = SCHEMAS[table].fieldNames()
    for rows in files:
        (spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])
         .coalesce(1).write.mode("append").parquet(os.path.join(data_dir, f"{table}.parquet")))


def _micro_batches(out):
    return len([f for f in os.listdir(os.path.join(out, "checkpoint", "commits")) if f.isdigit()])


def test_activity_feed_resumes_without_loss_or_repeats(spark, data_root):
    src = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="feed-")
    chunks = _split_feed(spark, src, os.path.join(work, "chunks"), "collection_activities",
                         "activity_id", 3)
    data_dir = os.path.join(work, "data")
    feed_dir = os.path.join(data_dir, "collection_activities.parquet")
    out = os.path.join(work, "out")
    _deliver(chunks[0], feed_dir)
    _deliver(chunks[1], feed_dir)
    first = streaming.stream_activity_feed(spark, data_dir, out).count()
    _deliver(chunks[2], feed_dir)
    final = streaming.stream_activity_feed(spark, data_dir, out)
    again = streaming.stream_activity_feed(spark, data_dir, out)
    batch = read_table(spark, src, "collection_activities").dropDuplicates(["activity_id"])
    cols = SCHEMAS["collection_activities"].fieldNames()
    assert 0 < first < final.count()
    assert sorted(final.select(cols).collect()) == sorted(batch.select(cols).collect())
    assert again.count() == final.count()


def test_payment_totals_equal_batch(spark, data_root):
    src = os.path.join(data_root, "odd")
    got = streaming.stream_payment_daily_totals(spark, src)
    pays = (read_table(spark, src, "payment_transactions")
            .filter(F.col("transaction_status") == "completed")
            .dropDuplicates(["transaction_id"]))
    want = pays.groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_amount").cast("decimal(28,2)").alias("collected"),
        F.count_distinct("account_id").alias("accounts"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_activity_counts_equal_batch(spark, data_root):
    src = os.path.join(data_root, "odd")
    got = streaming.stream_daily_activity_counts(spark, src)
    acts = read_table(spark, src, "collection_activities").dropDuplicates(["activity_id"])
    label = F.when(F.col("activity_type").isNull() | (F.col("activity_type") == ""),
                   F.lit("unknown")).otherwise(F.col("activity_type"))
    want = acts.groupBy(F.to_date("activity_datetime").alias("activity_date"), "collector_id",
                        label.alias("activity_type")).agg(F.count(F.lit(1)).alias("activities"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_branch_collections_equal_batch(spark, data_root):
    src = os.path.join(data_root, "odd")
    got = streaming.stream_branch_daily_collections(spark, src)
    rows = read_table(spark, src, "collection_transactions").dropDuplicates(["id"]) \
        .filter(F.col("status") == "completed")
    want = rows.groupBy("branch_id", F.to_date("transaction_date").alias("transaction_day")) \
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.sum("amount").cast("decimal(28,2)").alias("total_collected"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_daily_report_stream_equals_daily_summaries(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    got = streaming.stream_daily_report(spark, src)
    start, end = dt.date(2025, 10, 1), dt.date(2025, 10, 30)
    window = got.filter(F.col("report_date").between(F.lit(start), F.lit(end)))
    batch = case_jobs.daily_summary_history(spark, src, start, end).filter(
        (F.col("total_activities") > 0) | (F.col("total_payments") > 0))
    assert sorted(window.collect()) == sorted(batch.collect())


def test_day_partitions_give_the_same_totals(spark, data_root):
    src = os.path.join(data_root, "odd")
    by_month = streaming.stream_payment_daily_totals(spark, src)
    by_day = streaming.stream_payment_daily_totals(spark, src, partition_unit="day")
    assert sorted(by_month.collect()) == sorted(by_day.collect())


def test_processing_time_trigger_keeps_running_until_stopped(spark, data_root):
    from arrears.streaming import feeds
    src = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="running-")
    stream = feeds.table_stream(spark, src, "collection_activities")
    seen = []
    query = feeds.run_until_caught_up(stream, lambda df, i: seen.append(df.count()),
                                      os.path.join(out, "checkpoint"), interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and sum(seen) > 0
    finally:
        query.stop()


def test_daily_report_takes_a_backlog_in_one_batch(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    day = dt.date(2024, 3, 5)
    _write_files(spark, data, "customers", [{"customer_id": 1}])
    _write_files(spark, data, "users", [{"id": 5}])
    _write_files(spark, data, "finance_accounts", [{"account_id": 2, "customer_id": 1}])
    _write_files(spark, data, "collection_cases", [{"case_id": 3, "customer_id": 1}])
    _write_files(spark, data, "collection_activities", *(
        [{"activity_id": i, "case_id": 3, "collector_id": 5, "promise_amount": Decimal(10),
          "activity_datetime": dt.datetime(2024, 3, 5, 9)}] for i in (1, 2, 1)))
    _write_files(spark, data, "payment_transactions", *(
        [{"transaction_id": i, "account_id": 2, "payment_date": day, "payment_amount": Decimal(7),
          "transaction_status": "completed"}] for i in (1, 2, 2)))
    got = streaming.stream_daily_report(spark, data, out).collect()
    assert [tuple(r) for r in got] == [(day, 2, 2, 14, 2, 20)]
    assert _micro_batches(out) == 1


def test_payment_totals_take_a_backlog_in_one_batch(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    day = dt.date(2024, 3, 5)
    _write_files(spark, data, "payment_transactions", *(
        [{"transaction_id": i, "account_id": 2, "payment_date": day, "payment_amount": Decimal(7),
          "transaction_status": "completed"}] for i in (1, 2, 1)))
    got = streaming.stream_payment_daily_totals(spark, data, out).collect()
    assert [tuple(r) for r in got] == [(day, 2, 14, 1)]
    assert _micro_batches(out) == 1


def test_activity_counts_take_a_backlog_in_one_batch(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    _write_files(spark, data, "collection_activities", *(
        [{"activity_id": i, "collector_id": 5, "activity_type": "Call",
          "activity_datetime": dt.datetime(2024, 3, 5, 9)}] for i in (1, 2, 1)))
    got = streaming.stream_daily_activity_counts(spark, data, out).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 5), 5, "Call", 2)]
    assert _micro_batches(out) == 1


def test_branch_collections_take_a_backlog_in_one_batch(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    _write_files(spark, data, "collection_transactions", *(
        [{"id": i, "branch_id": 4, "amount": Decimal(7), "status": "completed",
          "transaction_date": dt.datetime(2024, 3, 5, 9)}] for i in (1, 2, 3)))
    got = streaming.stream_branch_daily_collections(spark, data, out).collect()
    assert [tuple(r) for r in got] == [(4, dt.date(2024, 3, 5), 3, 21)]
    assert _micro_batches(out) == 1


def test_activity_feed_takes_a_backlog_in_one_batch(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    _write_files(spark, data, "collection_activities", *(
        [{"activity_id": i, "activity_datetime": dt.datetime(2024, 3, 5, 9)}] for i in (1, 2, 1)))
    got = streaming.stream_activity_feed(spark, data, out).collect()
    assert sorted(r.activity_id for r in got) == [1, 2]
    assert _micro_batches(out) == 1
