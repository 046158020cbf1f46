"""Laws between reports: per-branch reports equal the single report run for
that branch, histories restricted to one period equal the period report,
and finer periods add up to coarser ones."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arrears.plans import ledger, portfolio

SCALES = ["sf0.01", "odd"]


def _codes(spark, data_dir, n=4):
    rows = (spark.read.parquet(os.path.join(data_dir, "finance_accounts.parquet"))
            .groupBy("branch_code").count().orderBy(F.desc("count"), "branch_code").limit(n))
    return [r.branch_code for r in rows.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_branch_reports_equal_single_reports(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    aging = defaultdict(set)
    for r in portfolio.aging_by_branch(spark, data_dir).collect():
        aging[r.branch_code].add((r.bucket, r["count"], r.amount, r.percentage))
    delinquency = {r.branch_code: r[1:] for r in
                   portfolio.delinquency_by_branch(spark, data_dir).collect()}
    npf = defaultdict(set)
    for r in portfolio.product_npf_by_branch(spark, data_dir).collect():
        npf[r.branch_code].add((r["product"], r.amount, r.npf))
    for code in _codes(spark, data_dir):
        single = {(r.bucket, r["count"], r.amount, r.percentage)
                  for r in portfolio.aging_buckets(spark, data_dir, code).collect()}
        assert single == aging[code]
        assert tuple(portfolio.delinquency_summary(spark, data_dir, code).collect()[0]) \
            == tuple(delinquency[code])
        single_npf = {(r["product"], r.amount, r.npf)
                      for r in portfolio.product_npf(spark, data_dir, code).collect()}
        assert single_npf == npf[code]


@pytest.mark.parametrize("scale", SCALES)
def test_branch_trends_and_kpis_equal_single_reports(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    codes = [r.branch_code for r in spark.read.parquet(
        os.path.join(data_dir, "branches.parquet")).select("branch_code").limit(3).collect()]
    trends = defaultdict(list)
    for r in portfolio.collection_trends_by_branch(spark, data_dir).collect():
        trends[r.branch_code].append(tuple(r[1:]))
    kpis = {r.branch_code: r for r in portfolio.portfolio_kpis_by_branch(spark, data_dir).collect()}
    for code in codes:
        single = [tuple(r) for r in
                  portfolio.collection_trends(spark, data_dir, branch=code).collect()]
        assert sorted(single) == sorted(trends[code])
        row = portfolio.portfolio_summary(spark, data_dir, branch=code).collect()[0]
        by_branch = kpis[code]
        assert (row.total_outstanding, row.active_accounts, row.total_collected,
                row.collection_rate, row.promises_to_pay, row.ptp_kept_rate) == (
            by_branch.total_outstanding, by_branch.active_accounts, by_branch.total_collected,
            by_branch.collection_rate, by_branch.promises_to_pay, by_branch.ptp_kept_rate)


@pytest.mark.parametrize("scale", SCALES)
def test_growth_per_branch_equals_filtered_growth(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    by_branch = {r.branch_id: tuple(r[1:])
                 for r in ledger.branch_period_growth(spark, data_dir).collect()}
    for branch_id in (1, 3, 7):
        single = ledger.period_growth(spark, data_dir, branch_id=branch_id).collect()[0]
        assert tuple(single) == by_branch[branch_id]


@pytest.mark.parametrize("scale", SCALES)
def test_history_and_periods_add_up(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    history = {(r.month, r.branch_id, r.target_amount): r
               for r in ledger.monthly_comparison_history(spark, data_dir).collect()
               if r.year == 2024}
    monthly = ledger.monthly_comparison(spark, data_dir, year=2024).collect()
    assert len(history) == len(monthly)
    for r in monthly:
        h = history[(r.month, r.branch_id, r.target_amount)]
        assert (h.transaction_count, h.total_collected, h.achievement_percentage) == (
            r.transaction_count, r.total_collected, r.achievement_percentage)
    quarters = {(r.quarter, r.branch_id): r
                for r in ledger.quarterly_comparison(spark, data_dir, year=2024).collect()}
    sums = defaultdict(lambda: [0, 0])
    seen = set()
    for r in monthly:
        if (r.month, r.branch_id) in seen:
            continue
        seen.add((r.month, r.branch_id))
        key = ((r.month - 1) // 3 + 1, r.branch_id)
        sums[key][0] += r.transaction_count
        sums[key][1] += r.total_collected or 0
    for key, (n, total) in sums.items():
        assert quarters[key].transaction_count == n
        assert (quarters[key].total_collected or 0) == total
