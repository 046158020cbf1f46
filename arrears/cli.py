"""Command line: run one job and show or store its result.

    python -m arrears list
    python -m arrears run monthly_comparison /data/collections --param year=2024
    spark-submit arrears/__main__.py run portfolio_summary /data/collections \\
        --param as_of=2025-10-30 --output /out/portfolio --format csv

Parameters are ``name=value`` and are converted to the type of the job's
default (dates and times in ISO form, numbers, booleans; JSON for lists).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import json
from collections.abc import Callable

from arrears.session import build_session

PLAN_MODULES = ["ledger", "portfolio", "cases", "widgets", "history", "followup", "maintenance",
                "approx", "streaming"]


def catalog() -> dict[str, Callable]:
    """Every job: public functions of the plan modules from (spark, data_dir) to a table."""
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"arrears.plans.{name}")
        for attr, fn in vars(module).items():
            own = inspect.isfunction(fn) and fn.__module__ == module.__name__
            if attr.startswith("_") or not own:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                jobs[attr] = fn
    return jobs


def _coerce(fn: Callable, name: str, text: str):
    params = inspect.signature(fn).parameters
    if name not in params:
        raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
    default = params[name].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(text)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    if isinstance(default, int):
        return int(text)
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="arrears", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    run.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:36s} {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return
    if args.job not in jobs:
        raise SystemExit(f"unknown job {args.job!r}; see 'python -m arrears list'")
    fn = jobs[args.job]
    kwargs = {}
    for item in args.param:
        key, _, value = item.partition("=")
        kwargs[key] = _coerce(fn, key, value)
    spark = build_session(f"arrears-{args.job}", args.master)
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
