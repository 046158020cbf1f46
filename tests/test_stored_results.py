"""What jobs store: reruns, corrections and bad input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from arrears.functions.text import compact_json, is_json_object
from arrears.plans import cases, maintenance, widgets
from arrears.session import work_dir
from arrears.sources import SCHEMAS, read_table
from arrears.sources.sinks import append_new_keys, dataset_path, in_partitions


def payments(spark, rows):
    """Made-up payments: id, account, day."""
    return spark.createDataFrame(
        [(i, account, day, Decimal(5), "Cash", "completed", None, None) for i, account, day in rows],
        SCHEMAS["payment_transactions"])


def test_payment_merge_moves_a_payment_and_keeps_rejections(spark, data_root):
    accounts = read_table(spark, os.path.join(data_root, "sf0.001"), "finance_accounts")
    known = accounts.filter("account_id is not null").first().account_id
    table = f"{tempfile.mkdtemp(prefix='payments-')}/table"
    march, april = dt.date(2025, 3, 5), dt.date(2025, 4, 5)
    first = payments(spark, [(1, known, march), (2, -5, march)])
    second = payments(spark, [(1, known, april), (3, -6, april)])
    for feed in (first, second, second):
        merged = maintenance.merge_payment_feed(spark, feed, accounts, table)
    assert [(r.transaction_id, r.payment_date) for r in merged.collect()] == [(1, april)]
    rejected = spark.read.parquet(f"{table}_quarantine").collect()
    assert sorted(r.transaction_id for r in rejected) == [2, 3]


def test_daily_report_rerun_replaces_its_own_lists(spark, data_root):
    data_dir, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="daily-")
    everyone = cases.daily_collection_report(spark, data_dir, out_dir=out).first()
    cases.daily_collection_report(spark, data_dir, collector=-1, out_dir=out)
    day = f"report_date={everyone.report_date}"
    assert spark.read.parquet(f"{out}/activities/{day}/scope=all").count() == everyone.total_activities > 0
    assert spark.read.parquet(f"{out}/activities/{day}/scope=-1").count() == 0
    again = cases.daily_collection_report(spark, data_dir, out_dir=out).first()
    assert again == everyone


def test_widgets_of_nobody_and_a_huge_limit(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert widgets.widget_data(spark, data_dir, user_id=-1).count() == 0
    from arrears.operators.widgets import widget_settings
    rows = spark.createDataFrame([(1, '{"limit":"99999999999999999999999"}'), (2, '{"limit":7} x')], "id bigint, config string")
    got = {r.widget_id: (r.is_object, r.limit) for r in widget_settings(rows).collect()}
    assert got[1] == (True, 2**31 - 1) and not got[2][0]


def test_widgets_of_other_selections_stay_and_one_is_read_alone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    everything = widgets.evaluate_widgets(spark, data_dir).collect()
    widgets.evaluate_widgets(spark, data_dir, branch_id=3)
    widgets.evaluate_widgets(spark, data_dir, start=dt.datetime(2024, 5, 1))
    folder = widgets.widget_folder(spark, data_dir)
    one = next(r.widget_id for r in everything if r.status == "ok")
    stored = widgets.stored_widget(spark, folder, one)
    assert sorted(map(str, stored.collect())) == sorted(str(r) for r in everything if r.widget_id == one)
    assert len(stored.inputFiles()) <= widgets.WIDGET_BUCKETS < len({r.widget_id for r in everything})
    assert "PartitionFilters: [isnotnull(bucket" in stored._jdf.queryExecution().executedPlan().toString()


def test_detail_of_one_case_leaves_that_of_all(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    cases.account_detail(spark, data_dir)
    stored = f"{dataset_path(spark, 'account_detail', data_dir, case_ids=None)}/activities"
    before = spark.read.parquet(stored).count()
    cases.account_detail(spark, data_dir, case_ids=[1])
    assert spark.read.parquet(stored).count() == before > 0


def test_pages_of_the_worklist_are_stored_apart(spark, data_root, monkeypatch):
    written = []
    monkeypatch.setattr(cases, "write_table", lambda rows, path: written.append(path))
    for choice in ({}, {"page": 2}, {"status": "Closed"}, {"search": "al"}, {}):
        cases.accounts_worklist(spark, os.path.join(data_root, "sf0.001"), **choice)
    assert written[0] == written[-1] and len(set(written)) == 4


def test_json_is_parsed_strictly_and_kept(spark):
    texts = {'{"a":1}': True, ' {"b": [1, {"c": "} ]"}]} ': True, "{}": True, "{'a':1}": False, '{"a":1} junk': False,
             '{"a":1},{"b":2}': False, '{"a":1}] []': False, '{"a":1}} {}': False, "[1]": False, "3": False, "": False, '{"a":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in rows.select("t", is_json_object(F.col("t")).alias("ok")).collect()} == texts
    text = spark.range(1).select(compact_json(F.lit('{ "b" : 1,\n "a":2.0, "x y": "p \\" q" }'))).first()[0]
    assert text == '{"b":1,"a":2.0,"x y":"p \\" q"}'


def test_stored_history_is_read_by_literal_partitions(spark):
    table = f"{tempfile.mkdtemp(prefix='history-')}/table"
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id bigint, part string")
    assert append_new_keys(spark, table, rows, "id", "part") == {"a", "b", None}
    append_new_keys(spark, table, rows.filter("id <> 1"), "id", "part")
    stored = spark.read.parquet(table)
    assert stored.count() == 3
    plan = stored.filter(in_partitions("part", {"a"}))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(
        getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))))
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    with pytest.raises(ValueError, match="shared storage"):
        work_dir(session)


def test_result_folder_does_not_depend_on_the_working_folder(spark, monkeypatch, tmp_path):
    before = dataset_path(spark, "job", "file:///data/corpus")
    monkeypatch.chdir(tmp_path)
    assert dataset_path(spark, "job", "file:///data/corpus") == before
