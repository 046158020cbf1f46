"""Writing results: snapshots, per-partition report tables and exports."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.session import work_dir

EXPORT_FORMATS = ("csv", "json")
# Zone-free timestamps keep all six fractional digits in text exports.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared work folder (``spark.checkpoint.dir``)."""
    return os.path.join(work_dir(spark), "arrears", *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), so rerunning one day's report
    swaps that day and leaves the others alone.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def export(df: DataFrame, path: str, fmt: str) -> None:
    """Export ``df`` to ``path`` as CSV with a header line or as JSON lines.

    NULL becomes an empty CSV field; text is written as UTF-8.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}, not {fmt!r}")
    writer = df.write.mode("overwrite").option("timestampNTZFormat", TIMESTAMP_TEXT) \
        .option("encoding", "UTF-8")
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "").option("emptyValue", '""').csv(path)
    else:
        writer.json(path)


def read_export(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read an export written by :func:`export` back with its schema."""
    reader = spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_TEXT) \
        .option("encoding", "UTF-8")
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.json(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in this run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def dataset_path(spark: SparkSession, job: str, data_dir: str, **selection: object) -> str:
    """A stable location for one job's stored results over one data folder and selection.

    Rerunning with the same data and ``selection`` (filters, pages, ranges) replaces them;
    other data folders and selections never touch them.
    """
    fs, p = _fs_path(spark, data_dir)
    folder = fs.makeQualified(p).toString()
    parts = [folder, repr(sorted(selection.items()))] if selection else [folder]
    return output_path(spark, job, *(hashlib.sha1(x.encode("utf-8")).hexdigest()[:12] for x in parts))


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location for one run's output under the work folder."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def keep_rejected(rejected: DataFrame, path: str) -> None:
    """Store one batch's rejected rows beside those of earlier batches.

    The folder is named by the rows' content, so a repeated batch replaces
    its own rows only. A batch without rejections stores nothing.
    """
    found = rejected.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rejected.columns))).first()
    if found[0]:
        write_table(rejected, f"{path}/batch={found[0]}-{found[1] % (1 << 64):016x}")


def in_partitions(partition_col: str, values: Iterable) -> Column:
    """Literal filter on partition values, which prunes the scan; NULL counts as a value."""
    values = list(values)
    known = F.col(partition_col).isin([v for v in values if v is not None])
    return known | F.col(partition_col).isNull() if None in values else known


def append_new_keys(spark: SparkSession, table_path: str, rows: DataFrame, key: str,
                    partition_col: str) -> set:
    """Append the rows of ``rows`` whose ``key`` the table lacks.

    Only the partitions the batch touches are read for the anti-join, and
    the table is appended to, never rewritten. Replaying a batch (after a
    restart) appends nothing twice. Returns the touched partition values; those
    of the first batch are read off the table, so that its rows are worked out once.
    """
    batch = rows.distinct()
    stored = spark.read.schema(rows.schema)
    if not path_exists(spark, table_path):
        batch.write.partitionBy(partition_col).parquet(table_path)
        return _values(stored.parquet(table_path), partition_col)
    touched = _values(rows, partition_col)
    existing = (stored.parquet(table_path).select(partition_col, key)
                .filter(in_partitions(partition_col, touched)))
    new_rows = batch.join(existing, (batch[key] == existing[key])
                          & batch[partition_col].eqNullSafe(existing[partition_col]), "left_anti")
    new_rows.write.mode("append").partitionBy(partition_col).parquet(table_path)
    return touched


def _values(df: DataFrame, column: str) -> set:
    return {r[0] for r in df.select(column).distinct().collect()}


def replace_partitions(df: DataFrame, table_path: str, partition_col: str) -> None:
    """Overwrite exactly the partitions present in ``df``."""
    write_table(df, table_path, [partition_col], replace_partitions=True)
