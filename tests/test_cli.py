"""The command line runs jobs with typed parameters and stores results."""

from __future__ import annotations

import os
import tempfile

from arrears.cli import catalog, main


def test_catalog_lists_jobs():
    jobs = catalog()
    assert "monthly_comparison" in jobs and "stream_daily_report" in jobs
    assert "patch_frame" not in jobs


def test_run_writes_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["run", "monthly_comparison", os.path.join(data_root, "sf0.001"), "--param",
          "year=2024", "--output", out, "--format", "csv"])
    rows = spark.read.option("header", True).csv(out).collect()
    assert rows and {"month", "branch_id", "achievement_percentage"} <= set(rows[0].asDict())


def test_run_coerces_dates(spark, data_root, capsys):
    main(["run", "recent_collections", os.path.join(data_root, "sf0.001"), "--param",
          "as_of=2025-10-30"])
    assert "total_collected" in capsys.readouterr().out


def test_list_shows_every_job_with_its_summary(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(catalog())
    assert any(line.startswith("portfolio_summary") and "Portfolio" in line for line in lines)
