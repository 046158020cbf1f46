"""Account history jobs against their reference SQL, on regular and odd data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from arrears.operators import history as ops
from arrears.operators import maintenance
from arrears.plans import history, widgets
from arrears.sources import SCHEMAS, read_table
from tests.oracle import assert_same

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(history.REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    assert_same(getattr(history, name)(spark, data_dir), data_dir, history.REFERENCE_SQL[name],
                check_types=name != "daily_report_archive")


def test_closing_a_month_again_replaces_only_that_date(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path)
    march, april = dt.date(2025, 3, 31), dt.date(2025, 4, 30)
    first = history.close_month(spark, data_dir, march, out).collect()
    again = history.close_month(spark, data_dir, march, out).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    both = history.close_month(spark, data_dir, april, out)
    accounts = read_table(spark, data_dir, "finance_accounts").count()
    for day in (march, april):
        assert both.filter(both.snapshot_date == day).count() == accounts
    untouched = read_table(spark, data_dir, "finance_account_snapshots").filter(
        f"snapshot_date not in (date'{march}', date'{april}')")
    assert both.count() == untouched.count() + 2 * accounts
    assert read_table(spark, out, "finance_account_snapshots").count() == both.count()


def test_refreshing_cases_again_changes_nothing(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    cases = history.refresh_cases(spark, data_dir, out_dir=str(tmp_path))
    again = history.ops.refresh_cases(
        cases, read_table(spark, data_dir, "payment_transactions"),
        read_table(spark, data_dir, "collection_activities"), history.REPORT_DATE)
    assert cases.exceptAll(again).isEmpty() and again.exceptAll(cases).isEmpty()


def test_new_users_are_added_once(spark, data_root, tmp_path):
    # Addresses and names made up for this test.
    new = spark.createDataFrame([
        (9001, " New.One@mail.example ", " New", "One", "collector"),
        (9002, "new.one@mail.example", "Second", "One", "viewer"),
        (9003, "OLD@mail.example", "Old", "Again", "viewer"),
        (9004, None, "No", "Address", "viewer"),
    ], "id bigint, email string, first_name string, last_name string, role string")
    users = spark.createDataFrame([(1, "old@mail.example ", "Old", None, "viewer", False)],
                                  SCHEMAS["users"])
    after, rejected = maintenance.add_users(users, new)
    assert sorted(map(tuple, after.collect())) == [
        (1, "old@mail.example ", "Old", None, "viewer", False),
        (9001, "new.one@mail.example", "New", "One", "collector", True)]
    assert {r.id: r.reason for r in rejected.collect()} == {
        9002: "duplicate_email", 9003: "duplicate_email", 9004: "invalid_email"}
    assert maintenance.add_users(after, new)[0].count() == 2


@pytest.mark.parametrize("scale", SCALES)
def test_dashboard_view_nests_the_evaluated_rows(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    start, end = dt.datetime(2024, 4, 1), dt.datetime(2024, 6, 30, 23, 59, 59, 999999)
    view = widgets.user_dashboard_view(spark, data_dir, 1, start, end, 3).collect()
    flat = widgets.widget_data(spark, data_dir, 1, start, end, 3).collect()
    nested = {(r.widget_id, *item) for r in view for item in r.data}
    assert nested == {(r.widget_id, *r[2:]) for r in flat if r.status == "ok"}
    statuses = {r.widget_id: r.status for r in flat}
    assert all(r.status == statuses.get(r.widget_id, r.widget_id and "ok") for r in view)
    owned = read_table(spark, data_dir, "user_dashboards").filter("user_id = 1")
    shown = widgets.dashboard_contents(spark, data_dir).join(
        owned.selectExpr("id as dashboard_id"), "dashboard_id", "left_semi").collect()
    assert sorted((r.dashboard_id, r.widget_seq, r.widget_id or 0) for r in view) == sorted(
        (r.dashboard_id, r.widget_seq, r.widget_id or 0) for r in shown)
    assert all([i.row_no for i in r.data] == list(range(1, len(r.data) + 1)) for r in view)


def test_timeline_keeps_events_without_account_or_time(spark):
    activities = spark.createDataFrame([], SCHEMAS["collection_activities"])
    promises = spark.createDataFrame([], SCHEMAS["promise_to_pay"])
    rows = [(1, 7, dt.date(2024, 1, 5), 10), (2, 7, None, 20), (3, None, dt.date(2024, 1, 6), 40),
            (4, 0, dt.date(2024, 1, 6), 80), (5, None, None, 160)]
    payments = spark.createDataFrame(
        rows, "transaction_id long, account_id long, payment_date date, payment_amount int").selectExpr(
        "transaction_id", "account_id", "payment_date", "cast(payment_amount as decimal(18,2)) payment_amount",
        "'completed' transaction_status")
    got = {(r.event_id, r.account_id, r.seq, int(r.collected_so_far))
           for r in ops.account_timeline(activities, promises, payments).collect()}
    assert got == {(1, 7, 1, 10), (2, 7, 2, 30), (3, None, 1, 40), (4, 0, 1, 80), (5, None, 2, 200)}
