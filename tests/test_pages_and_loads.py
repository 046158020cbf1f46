"""Paging through the stored worklist, case details and one-pass loads."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from arrears.operators import cases as ops
from arrears.plans import cases, maintenance, widgets
from arrears.sources import read_table


def test_pages_of_the_stored_worklist_follow_the_full_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    stored = cases.store_worklist(spark, data_dir, sort_by="last_payment_date", sort_order="desc")
    matches = ops.worklist_matches(*(read_table(spark, data_dir, t) for t in (
        "collection_cases", "customers", "finance_accounts")))
    everything = [r.case_id for r in matches.orderBy(F.col("last_payment_date").desc_nulls_last(), "case_id").collect()]
    limit = 70
    last = -(-len(everything) // limit)
    for page in (1, 2, last // 2, last):
        rows = cases.worklist_page(spark, data_dir, page=page, limit=limit, stored=stored).collect()
        assert [r.case_id for r in rows] == everything[(page - 1) * limit:page * limit]
        assert [r.page_rank for r in rows] == list(range(1, len(rows) + 1))
    assert cases.worklist_page(spark, data_dir, page=last + 1, limit=limit, stored=stored).count() == 0


def test_a_page_reads_its_own_range_only(spark):
    from arrears.sources.pages import read_page, write_sorted
    folder = f"{tempfile.mkdtemp(prefix='pages-')}/list"
    rows = spark.range(40000).select("id", F.lit("x" * 50).alias("pad"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted(rows, folder, [F.col("id").desc()], ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{folder}/sort_range=*")) == 4
    page, length = read_page(spark, folder, rows.select("id").schema, 1995, 20)
    assert length == 40000
    assert [r.id for r in page.orderBy("page_rank").collect()] == list(range(119, 99, -1))
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan and "position" in plan.split("PushedFilters")[1]


def test_an_empty_worklist_has_no_pages(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert cases.accounts_worklist(spark, data_dir, search="no such name").collect() == []


def test_case_details_hold_customer_and_account(spark, data_root):
    data_dir, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="detail-")
    detail = {r.case_id: r for r in cases.account_detail(spark, data_dir, out_dir=out).collect()}
    stored = spark.read.parquet(f"{out}/cases").collect()
    assert {r.case_id for r in stored} == set(detail)
    for r in stored:
        assert r.customer.name == detail[r.case_id].customer_name
        assert r.account.account_id == r.account_id == detail[r.case_id].account_id
        assert r.account.installment_formatted.endswith("ر.س.")


def test_activities_without_a_time_come_last(spark):
    when = dt.datetime(2025, 1, 2, 9)
    acts = spark.createDataFrame(
        [(1, 7, when), (2, 7, None), (3, 7, when + dt.timedelta(days=1)), (4, 7, None), (5, 8, None)],
        "activity_id long, case_id long, activity_datetime timestamp_ntz").selectExpr(
        "*", "'Call' activity_type", "'' activity_result", "0 promise_amount", "current_date() promise_date",
        "'' notes", "1L collector_id")
    known = spark.createDataFrame([(7,), (7,), (8,)], "case_id long")
    users = spark.createDataFrame([(1, "A", "B")], "id long, first_name string, last_name string")
    got = sorted((r.case_id, r.seq, r.activity_id) for r in ops.case_activities(known, acts, users).collect())
    assert [g[:2] for g in got] == [(7, 1), (7, 2), (7, 3), (7, 4), (8, 1)]
    assert [g[2] for g in got] == [1, 3, 2, 4, 5]


def test_ledger_load_writes_months_once_and_in_few_files(spark, data_root):
    data_dir, out = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="ledger-")
    loaded = maintenance.ingest_collection_ledger(spark, data_dir, out)
    first = sorted(map(str, loaded.collect()))
    months = glob.glob(f"{out}/accepted=true/load_month=*")
    assert months and all(len(glob.glob(f"{m}/*.parquet")) == 1 for m in months)
    rejected = spark.read.parquet(f"{out}/accepted=false")
    assert rejected.count() > 0 and rejected.filter("reason is null").isEmpty()
    again = maintenance.ingest_collection_ledger(spark, data_dir, out)
    assert sorted(map(str, again.collect())) == first


def test_dashboards_of_one_user(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    everyone = widgets.dashboard_catalog(spark, data_dir).collect()
    user = everyone[0].user_id
    mine = [r for r in everyone if r.user_id == user]
    assert widgets.dashboard_catalog(spark, data_dir, user).collect() == mine
    contents = widgets.dashboard_contents(spark, data_dir, user).collect()
    assert {r.dashboard_id for r in contents} == {r.id for r in mine}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_starter_dashboards_are_added_once(spark, data_root, scale):
    data_dir, out = os.path.join(data_root, scale), tempfile.mkdtemp(prefix="starter-")
    old = {t: read_table(spark, data_dir, t) for t in ("users", "user_dashboards", "dashboard_widgets")}
    owners = {r.user_id for r in old["user_dashboards"].collect()}
    without = {r.id for r in old["users"].filter("is_active").collect()} - owners - {None}
    boards = {r.id for r in old["user_dashboards"].collect()} | {r.dashboard_id for r in old["dashboard_widgets"].collect()}
    rows = widgets.starter_dashboards(spark, data_dir, out).collect()
    assert {r.user_id for r in rows} == without and len(rows) == 6 * len(without)
    assert len({r.widget_id for r in rows}) == len(rows) and len({r.dashboard_id for r in rows}) == len(without)
    assert not {r.dashboard_id for r in rows} & boards
    assert not {r.widget_id for r in rows} & {r.id for r in old["dashboard_widgets"].collect()}
    assert widgets.starter_dashboards(spark, data_dir, out).count() == 0
    assert read_table(spark, out, "user_dashboards").count() == old["user_dashboards"].count() + len(without)
    assert read_table(spark, out, "dashboard_widgets").count() == old["dashboard_widgets"].count() + len(rows)
