"""Operators that split hot keys stay exact on skewed rows built here:
one account with most payments, many copies of one payment, and one case
spread over days with tied times."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from arrears.operators import cases as ops
from arrears.operators.portfolio import promise_followthrough

PAYMENT_SCHEMA = ("transaction_id bigint, account_id bigint, payment_date date, "
                  "payment_amount decimal(18,2), payment_method string, "
                  "transaction_status string, receipt_number string, collected_by bigint")
ACTIVITY_SCHEMA = ("activity_id bigint, case_id bigint, account_id bigint, collector_id bigint, "
                   "activity_type string, activity_result string, "
                   "activity_datetime timestamp_ntz, created_at timestamp_ntz, "
                   "promise_amount decimal(18,2), promise_date date, notes string")


def _skewed_payments(rnd):
    # Made-up payments for the test: account 1 holds most rows, some ids
    # arrive many times, account 9 does not exist.
    rows = []
    for tid in range(1, 301):
        account = 1 if tid <= 240 else rnd.choice([2, 3, 9])
        day = dt.date(2025, 10, 1) + dt.timedelta(days=rnd.randint(0, 6))
        row = (tid, account, day, Decimal(rnd.randint(-500, 90000)) / 100, "cash",
               rnd.choice(["completed", "failed", "pending"]), None, 1)
        rows.extend([row] * (40 if tid == 7 else rnd.randint(1, 3)))
    rnd.shuffle(rows)
    return rows


def test_recent_payments_exact_under_skew(spark):
    rnd = random.Random(11)
    rows = _skewed_payments(rnd)
    payments = spark.createDataFrame(rows, PAYMENT_SCHEMA).repartition(6)
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "account_id bigint")
    got = sorted((r.account_id, r.rank, r.transaction_id)
                 for r in ops.recent_payments(payments, accounts, 10).collect())
    unique = {r[0]: r for r in rows if r[1] in (1, 2, 3)}
    want = []
    for account in (1, 2, 3):
        mine = sorted((r for r in unique.values() if r[1] == account),
                      key=lambda r: (-r[2].toordinal(), r[0]))[:10]
        want += [(account, i + 1, r[0]) for i, r in enumerate(mine)]
    assert got == sorted(want)


def test_case_numbering_exact_under_skew(spark):
    rnd = random.Random(5)
    # Made-up activities for the test: case 1 spans many days with tied times.
    base = dt.datetime(2025, 10, 1, 9, 0)
    rows = []
    for aid in range(1, 121):
        case = 1 if aid <= 100 else 2
        when = base + dt.timedelta(days=rnd.randint(0, 9), hours=rnd.choice([0, 0, 3]))
        row = (aid, case, case, 1, "Call", "contacted", when, when, None, None, "note")
        rows.extend([row] * rnd.randint(1, 2))
    rows.append((500, 77, 77, 1, "Call", "x", base, base, None, None, None))
    activities = spark.createDataFrame(rows, ACTIVITY_SCHEMA).repartition(5)
    cases = spark.createDataFrame([(1,), (2,)], "case_id bigint")
    users = spark.createDataFrame([(1, "A", "B")], "id bigint, first_name string, last_name string")
    got = sorted((r.case_id, r.seq, r.activity_id)
                 for r in ops.case_activities(cases, activities, users).collect())
    unique = {r[0]: r for r in rows if r[1] in (1, 2)}
    want = []
    for case in (1, 2):
        ordered = sorted((r for r in unique.values() if r[1] == case), key=lambda r: (r[6], r[0]))
        want += [(case, i + 1, r[0]) for i, r in enumerate(ordered)]
    assert got == sorted(want)


def test_promise_followthrough_exact_under_skew(spark):
    rnd = random.Random(3)
    rows = _skewed_payments(rnd)
    payments = spark.createDataFrame(rows, PAYMENT_SCHEMA).repartition(4)
    # Made-up promises for the test, most on the hot account.
    promises = []
    for pid in range(1, 61):
        made = dt.date(2025, 9, 28) + dt.timedelta(days=rnd.randint(0, 8))
        due = made + dt.timedelta(days=rnd.randint(0, 5)) if pid % 10 else None
        kept = rnd.choice([True, False, None])
        promises.append((pid, 1 if pid <= 45 else 2, 1, made, due, kept))
    frame = spark.createDataFrame(promises, "ptp_id bigint, account_id bigint, "
                                            "collector_id bigint, created_date date, "
                                            "promise_date date, kept_flag boolean")
    got = {r.ptp_id: r.paid_in_window for r in promise_followthrough(frame, payments).collect()}
    unique = {r[0]: r for r in rows if r[5] == "completed"}
    for pid, account, _, made, due, _ in promises:
        if due is None:
            assert got[pid] is None
            continue
        want = sum((r[3] for r in unique.values() if r[1] == account and made <= r[2] <= due),
                   Decimal("0.00"))
        assert got[pid] == want, (pid, got[pid], want)


def test_latest_payment_lists_are_bounded_and_ordered(spark):
    rows = _skewed_payments(random.Random(2))
    payments = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "account_id bigint")
    lists = ops.latest_payment_lists(ops.recent_payments(payments, accounts, 10)).collect()
    for row in lists:
        ranks = [p.rank for p in row.payments]
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_breakdown_maps(spark):
    # Made-up breakdown rows for the test.
    breakdown = spark.createDataFrame(
        [("activity_type", "Call", 3), ("activity_type", "unknown", 1),
         ("activity_result", "contacted", 4), ("payment_method", "cash", 2)],
        "dimension string, value string, count bigint")
    row = ops.breakdown_maps(breakdown).collect()[0]
    assert row.activity_type == {"Call": 3, "unknown": 1}
    assert row.activity_result == {"contacted": 4} and row.payment_method == {"cash": 2}


def test_account_detail_stores_nested_parts(spark, data_root):
    import os
    import tempfile

    from arrears.plans import cases as jobs
    out = tempfile.mkdtemp(prefix="detail-")
    data_dir = os.path.join(data_root, "odd")
    flat = jobs.account_detail(spark, data_dir, case_ids=[1, 2, 3], out_dir=out).collect()
    acts = spark.read.parquet(f"{out}/activities").collect()
    lists = {r.account_id: r.payments for r in spark.read.parquet(f"{out}/payments").collect()}
    assert {r.case_id for r in acts} <= {1, 2, 3}
    for r in flat:
        assert r.activity_count == sum(1 for a in acts if a.case_id == r.case_id)
        assert r.payment_count == len(lists.get(r.account_id, []))
