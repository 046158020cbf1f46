"""Checked loads and bulk changes, against brute-force versions and on
small tables built here."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from arrears.operators import maintenance as ops
from arrears.plans import maintenance as jobs
from arrears.sources import read_table

BRANCH_SCHEMA = ("id bigint, branch_code string, branch_name string, region string, "
                 "city string, manager_id bigint, is_active boolean")


def _branches(spark):
    # Made-up branch rows for the test.
    rows = [(1, "BR001", "Head", "Central", "Riyadh", 7, True),
            (2, "BR002", "Malaz", "Central", "Riyadh", None, True),
            (3, "BR003", "Corniche", "Western", "Jeddah", 2, False)]
    return spark.createDataFrame(rows, BRANCH_SCHEMA)


def test_patch_rows_sets_nulls_and_rejects_bad_patches(spark):
    patches = jobs.patch_frame(spark, "branches", ["id"], [
        {"id": 1, "set": {"city": None}},
        {"id": 2, "set": {"region": "A"}},
        {"id": 2, "set": {"region": "B"}},
        {"id": 3, "set": {}},
        {"id": 9, "set": {"city": "Abha"}},
    ])
    snapshot, rejected = ops.patch_rows(_branches(spark), patches, "id")
    rows = {r.id: r for r in snapshot.collect()}
    assert rows[1].city is None and rows[1].region == "Central"
    assert rows[2].region == "Central"
    assert rows[3].is_active is False
    reasons = sorted((r.id, r.reason) for r in rejected.collect())
    assert reasons == [(2, "ambiguous"), (2, "ambiguous"), (3, "no_fields"), (9, "not_found")]


def test_soft_delete_is_idempotent(spark):
    keys = spark.createDataFrame([(2,), (2,), (99,)], "id bigint")
    once, missing = ops.soft_delete(_branches(spark), keys)
    twice, _ = ops.soft_delete(once, keys)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.is_active for r in once.collect()} == {1: True, 2: False, 3: False}
    assert [r.id for r in missing.collect()] == [99]


def test_delete_rows_respects_scope(spark):
    keys = spark.createDataFrame([(1,), (2,), (5,)], "id bigint")
    scope = spark.createDataFrame([(2,), (3,)], "id bigint")
    snapshot, kept = ops.delete_rows(_branches(spark), keys, "id", scope)
    assert sorted(r.id for r in snapshot.collect()) == [1, 3]
    assert sorted(r.id for r in kept.collect()) == [1, 5]


def _sequential_registrations(rows):
    """Row-by-row registration, the way a request handler would do it."""
    seen, out = set(), {}
    for r in sorted(rows, key=lambda r: r.id):
        email = r.email.strip().lower() if r.email is not None else None
        first = (r.first_name or "").strip()
        last = (r.last_name or "").strip()
        if email is None or not re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", email):
            reason = "invalid_email"
        elif not first or not last:
            reason = "required"
        elif r.role not in ("admin", "manager", "collector", "viewer"):
            reason = "invalid_role"
        elif email in seen:
            reason = "duplicate_email"
        else:
            reason = None
            seen.add(email)
        out[r.id] = (email, reason)
    return out


def test_registrations_match_sequential_processing(spark, data_root):
    for scale in ("odd", "sf0.01"):
        users = read_table(spark, os.path.join(data_root, scale), "users")
        got = {r.id: (r.email, r.reason) for r in ops.check_registrations(users).collect()}
        assert got == _sequential_registrations(users.collect())


def _sequential_branches(rows, users):
    seen, out = set(), {}
    for r in sorted(rows, key=lambda r: r.id):
        code = r.branch_code.strip() if r.branch_code is not None else None
        name = r.branch_name.strip() if r.branch_name is not None else None
        if not code or not name:
            reason = "required"
        elif code in seen:
            reason = "duplicate_code"
        elif r.manager_id is not None and r.manager_id not in users:
            reason = "unknown_manager"
        else:
            reason = None
            seen.add(code)
        out[r.id] = (code, reason)
    return out


def test_branch_creates_match_sequential_processing(spark, data_root):
    for scale in ("odd", "sf0.01"):
        data_dir = os.path.join(data_root, scale)
        branches = read_table(spark, data_dir, "branches")
        users = read_table(spark, data_dir, "users")
        got = {r.id: (r.branch_code, r.reason)
               for r in ops.check_branch_creates(branches, users).collect()}
        ids = {r.id for r in users.collect()}
        assert got == _sequential_branches(branches.collect(), ids)


def test_payment_feed_merge_is_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    table = os.path.join(tempfile.mkdtemp(prefix="payments-"), "table")
    feed = read_table(spark, data_dir, "payment_transactions")
    accounts = read_table(spark, data_dir, "finance_accounts")
    first = sorted(jobs.merge_payment_feed(spark, feed, accounts, table).collect())
    second = sorted(jobs.merge_payment_feed(spark, feed, accounts, table).collect())
    assert first == second
    assert len(first) == len({r.transaction_id for r in first})
    known = {r.account_id for r in accounts.collect()}
    assert all(r.account_id in known for r in first)


def test_target_duplicates_all_fail(spark):
    # Made-up target rows for the test, including broken ones.
    targets = spark.createDataFrame(
        [(1, 2024, 1, 5.0), (1, 2024, 1, 6.0), (1, 2024, 13, 1.0), (9, 2024, 2, 1.0),
         (1, 2019, 2, 1.0), (1, 2024, 3, None), (1, 2024, 4, 0.0)],
        "branch_id bigint, target_year int, target_month int, target_amount double"
    ).withColumn("target_amount", F.col("target_amount").cast("decimal(18,2)"))
    got = sorted((r.target_month, r.target_year, r.branch_id, r.reason)
                 for r in ops.check_targets(targets, _branches(spark)).collect())
    assert got == [(1, 2024, 1, "duplicate_key"), (1, 2024, 1, "duplicate_key"),
                   (2, 2019, 1, "period"), (2, 2024, 9, "unknown_branch"),
                   (3, 2024, 1, "required"), (4, 2024, 1, None), (13, 2024, 1, "period")]


def test_export_round_trip_keeps_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    from arrears.operators.ledger import transactions_in_range
    from arrears.plans.params import RANGE_END, RANGE_START
    want = sorted(transactions_in_range(read_table(spark, data_dir, "collection_transactions"),
                                        RANGE_START, RANGE_END, 3).collect())
    for fmt in ("csv", "json"):
        got = sorted(jobs.report_export(spark, data_dir, fmt=fmt).collect())
        assert got == want


def test_insert_if_absent_rejects_existing_and_repeated_keys(spark):
    # Made-up incoming branch rows for the test.
    rows = spark.createDataFrame([
        (10, "BR010", "New", "Eastern", "Dammam", None, True),
        (11, "BR001", "Clash", "Central", "Riyadh", None, True),
        (12, "BR010", "Again", "Eastern", "Khobar", None, True),
    ], BRANCH_SCHEMA)
    snapshot, rejected = ops.insert_if_absent(_branches(spark), rows, "branch_code", "id")
    assert sorted(r.id for r in snapshot.collect()) == [1, 2, 3, 10]
    assert sorted((r.id, r.reason) for r in rejected.collect()) == [
        (11, "exists"), (12, "duplicate_key")]
    again, _ = ops.insert_if_absent(snapshot, rows, "branch_code", "id")
    assert sorted(again.collect()) == sorted(snapshot.collect())


def test_validate_rows_applies_rules_in_order(spark):
    # Made-up widget rows for the test, including broken ones.
    rows = spark.createDataFrame([
        (1, 1, " chart ", 3, 4, '{"a":1}'),
        (2, 1, "  ", 3, 4, '{"a":1}'),
        (3, 1, "chart", 13, 4, '{"a":1}'),
        (4, 9, "chart", 3, 4, '{"a":1}'),
        (5, 1, "chart", 3, 4, '["a"]'),
        (5, 1, "chart", 3, 4, '{"a":1}'),
    ], "id bigint, dashboard_id bigint, widget_type string, width int, height int, config string")
    boards = spark.createDataFrame([(1,)], "id bigint")
    got = ops.validate_rows(
        rows, [ops.required("widget_type"), ops.in_range("width", 1, 12),
               ops.in_range("height", 1, 10), ops.json_object("config")],
        trim=["widget_type"], unique=["id", "config"],
        parents=[("dashboard_id", boards, "id")])
    result = sorted((r.id, r.config, r.widget_type, r.reason) for r in got.collect())
    assert result == [(1, '{"a":1}', "chart", None), (2, '{"a":1}', "", "required"),
                      (3, '{"a":1}', "chart", "width"),
                      (4, '{"a":1}', "chart", "missing_dashboard_id"),
                      (5, '["a"]', "chart", "config"), (5, '{"a":1}', "chart", None)]


def test_widget_load_adds_each_widget_once(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="widgets-")
    first = jobs.widget_load(spark, data_dir, out)
    accepted = first.filter("accepted").count()
    assert spark.read.parquet(f"{out}/accepted").count() == accepted
    jobs.widget_load(spark, data_dir, out)
    assert spark.read.parquet(f"{out}/accepted").count() == accepted
    assert spark.read.parquet(f"{out}/accepted").filter("widget_title <> trim(widget_title)").isEmpty()


def test_worklist_page_summary_is_stored(spark, data_root):
    from arrears.plans import cases as case_jobs
    data_dir = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="worklist-")
    page = case_jobs.accounts_worklist(spark, data_dir, out_dir=out).collect()
    summary = spark.read.parquet(f"{out}/page_summary").collect()
    assert sum(r.status_cases for r in summary) == len(page)
    assert all(r.total_cases == page[0].total_cases for r in summary)
