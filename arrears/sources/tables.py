"""Reading the collections tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from arrears.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    A declared schema skips schema inference and fails fast on a type
    change, while Catalyst still prunes columns and pushes filters into
    the Parquet scan of whatever the caller selects.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables into a name -> DataFrame mapping."""
    return {name: read_table(spark, data_dir, name) for name in names}


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated deliveries of a row.

    Rows sharing ``key`` are identical copies, so a DISTINCT over the
    projected columns (which must include ``key``) removes exactly the
    copies. It runs as a hash aggregate keyed by the whole row with a
    map-side partial step: each task collapses its own copies before the
    shuffle, so even an id delivered a huge number of times sends one row
    per task, and the shuffle spreads rows by their full content rather than
    by a possibly hot account, case or collector. Callers filter and project
    first, so filters still reach the scan and the shuffle carries only
    surviving rows and columns.
    """
    if key not in df.columns:
        raise ValueError(f"the projection must keep the key column {key!r}")
    return df.distinct()
