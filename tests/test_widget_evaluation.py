"""Widget evaluation against the individual widget reports, with each
widget's config parsed in plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from arrears.operators import widgets as ops
from arrears.plans import widgets
from arrears.sources import read_table


def _expected_status(config):
    try:
        parsed = json.loads(config) if config is not None else None
    except ValueError:
        return None, "invalid_config"
    if not isinstance(parsed, dict):
        return None, "invalid_config"
    if parsed.get("dataSource") not in ("summary", "performance_trends", "branch_comparison"):
        return parsed, "not_implemented"
    return parsed, "ok"


def _limit(parsed):
    if "limit" not in parsed:
        return 10
    value = parsed["limit"]
    if value is None:
        return None
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    if isinstance(value, str) and value.isdigit():
        return int(value)
    return 10


def test_widgets_follow_their_config(spark, data_root):
    for scale in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, scale)
        got = defaultdict(list)
        for r in widgets.evaluate_widgets(spark, data_dir).collect():
            got[r.widget_id].append(r)
        ledger = read_table(spark, data_dir, "collection_transactions")
        summary = ops.widget_summary(ledger).collect()[0]
        trends = {p: ops.widget_trends(ledger, p).collect()
                  for p in ("daily", "weekly", "monthly")}
        ranked = ops.widget_branch_comparison(ledger, read_table(spark, data_dir, "branches"),
                                              limit=None).collect()
        boards = {r.id for r in read_table(spark, data_dir, "user_dashboards").collect()}
        for w in read_table(spark, data_dir, "dashboard_widgets").collect():
            if w.dashboard_id not in boards:
                assert w.id not in got
                continue
            rows = sorted(got[w.id], key=lambda r: r.row_no)
            parsed, status = _expected_status(w.config)
            if status != "ok":
                assert [(r.status, r.row_no) for r in rows] == [(status, 0)], w
                continue
            source = parsed["dataSource"]
            assert all(r.status == "ok" for r in rows)
            if source == "summary":
                assert [(r.total_collected, r.transaction_count) for r in rows] == [
                    (summary.total_collected, summary.total_transactions)]
            elif source == "performance_trends":
                period = parsed.get("period")
                period = period if period in ("daily", "weekly", "monthly") else "monthly"
                assert [(r.period_date, r.total_collected, r.transaction_count) for r in rows] \
                    == [(t.period_date, t.total_collected, t.transaction_count)
                        for t in trends[period]]
            else:
                limit = _limit(parsed)
                want = ranked if limit is None else ranked[:limit]
                assert [(r.row_no, r.branch_code, r.total_collected) for r in rows] == [
                    (b.position, b.branch_code, b.total_collected) for b in want]


def test_widgets_from_maintained_day_totals(spark, data_root):
    from arrears.plans import streaming
    data_dir = os.path.join(data_root, "odd")
    totals = streaming.stream_branch_daily_collections(spark, data_dir)
    tables = {n: read_table(spark, data_dir, n) for n in (
        "dashboard_widgets", "user_dashboards", "collection_transactions", "branches")}
    args = (tables["dashboard_widgets"], tables["user_dashboards"],
            tables["collection_transactions"], tables["branches"])
    scanned = sorted(ops.evaluate_widgets(*args).collect(), key=str)
    maintained = sorted(ops.evaluate_widgets(*args, day_totals=totals).collect(), key=str)
    assert scanned == maintained
