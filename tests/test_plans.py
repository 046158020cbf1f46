"""Plan checks: no Python in the plans, filters reach the scans, and the
unpartitioned windows only see aggregated rows."""

from __future__ import annotations

import os

import pytest

from arrears.operators import cases as case_ops
from arrears.plans import cases, history, ledger, portfolio, widgets
from arrears.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Plans as they are for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffled(df) -> list[str]:
    """The columns that each shuffle of the plan carries, as schema text."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append(node.schema().catalogString())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found


@pytest.mark.parametrize("job", [
    ledger.monthly_comparison, ledger.branch_comparison, ledger.period_growth,
    portfolio.portfolio_summary, portfolio.collection_trends, portfolio.collector_scorecard,
    cases.daily_activities, cases.case_worklist, cases.recent_payments,
    widgets.evaluate_widgets,
])
def test_no_python_in_plan(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_range_reaches_the_scan(spark, data_root):
    plan = _plan(ledger.monthly_comparison(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(transaction_date" in plan
    assert "EqualTo(status,completed)" in plan


def test_day_filter_reaches_the_scan(spark, data_root):
    plan = _plan(cases.daily_payments(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(payment_date" in plan or "GreaterThanOrEqual(payment_date" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(ledger.ledger_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<branch_id:bigint,customer_id:bigint,collector_id:bigint," \
           "transaction_date:timestamp_ntz,amount:decimal(18,2),status:string>" in plan
    plan = _plan(ledger.period_growth(spark, os.path.join(data_root, "sf0.001")))
    assert "customer_id" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_recent_payments_uses_window_group_limit(spark, data_root):
    plan = _plan(cases.recent_payments(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_paging_and_top_k_avoid_a_global_sort(spark, data_root):
    for job in (cases.worklist_page, ledger.top_branches, ledger.top_collectors):
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert "TakeOrderedAndProject" in plan


def test_latest_payments_trimmed_before_the_shuffle(spark, data_root):
    plan = _plan(cases.recent_payments(spark, os.path.join(data_root, "sf0.001")))
    below_exchange = plan.split("Exchange hashpartitioning(account_id")[1]
    assert "WindowGroupLimit" in below_exchange


def test_no_cross_joins_or_python_in_any_report(spark, data_root):
    import inspect

    from arrears.cli import catalog
    data_dir = os.path.join(data_root, "sf0.001")
    writers = ("stream_", "load_", "ingest_", "daily_collection_report", "widget_data",
               "report_export", "_load")
    checked = 0
    for name, job in sorted(catalog().items()):
        params = list(inspect.signature(job).parameters.values())[2:]
        if any(p.default is inspect.Parameter.empty for p in params):
            continue
        if any(name.startswith(w) or name.endswith(w) for w in writers):
            continue
        plan = _plan(job(spark, data_dir))
        for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                   "ArrowEvalPython"):
            assert op not in plan, (name, op)
        checked += 1
    assert checked > 60


def test_case_details_shuffle_stored_columns_only(spark, data_root, no_broadcast):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"), "collection_cases", "customers", "finance_accounts")
    details = case_ops.case_profiles(*t.values())
    assert "outstanding_formatted" in details.schema.simpleString()
    moved = _shuffled(details)
    assert len(moved) == 4 and not any("formatted" in x for x in moved)


def test_case_history_meets_the_cases_once(spark, data_root, no_broadcast):
    history = cases.case_activities(spark, os.path.join(data_root, "sf0.001"))
    # One to drop copies, one to number and shift by the days before, one to join the collectors.
    assert sum("notes:" in x for x in _shuffled(history)) == 3


def test_case_history_of_some_cases_reads_their_activities_only(spark, data_root, no_broadcast):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"), "collection_cases", "collection_activities", "users")
    t["collection_cases"] = t["collection_cases"].filter("case_id in (1, 2)")
    scans = [x for x in _plan(case_ops.case_activities(*t.values())).splitlines() if "activity_id" in x and "PushedFilters" in x]
    assert len(scans) == 2 and all("In(case_id, [1,2])" in x for x in scans)


def test_timeline_shuffles_its_events_once(spark, data_root, no_broadcast):
    timeline = history.account_timeline(spark, os.path.join(data_root, "sf0.001"))
    assert sum("event_type:" in x for x in _shuffled(timeline)) == 1
