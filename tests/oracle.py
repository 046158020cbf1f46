"""Run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["branches", "collection_targets", "users", "customers", "finance_accounts",
          "collection_cases", "collection_activities", "payment_transactions", "promise_to_pay",
          "collection_transactions", "user_dashboards", "dashboard_widgets", "collectors",
          "collector_performance", "finance_account_snapshots"]


# DuckDB type names and the Spark types they stand for.
SPARK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date",
               "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "DOUBLE": "double"}


def _spark_type(duck: str) -> str:
    if duck.startswith("DECIMAL"):
        return duck.lower().replace(" ", "")
    return SPARK_TYPES.get(duck, duck)


def duckdb_relation(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con, con.sql(sql)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    _, rel = duckdb_relation(data_dir, sql)
    return rel.columns, rel.fetchall()


def duckdb_types(data_dir: str, sql: str) -> list[str]:
    _, rel = duckdb_relation(data_dir, sql)
    return [_spark_type(str(t)) for t in rel.types]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, (dt.datetime, dt.date, str, int, bool)) or value is None:
        return value
    if isinstance(value, dict):
        return str(sorted(value.items()))
    return str(value)


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(spark_df, data_dir: str, sql: str, check_types: bool = True) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    if check_types:
        got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
        assert got_types == duckdb_types(data_dir, sql), (got_types, duckdb_types(data_dir, sql))
    got = normalised(spark_df.collect())
    want = normalised(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
