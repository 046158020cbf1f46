"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import arrears
from arrears.session import work_dir

# White space of the word definition: space, tab, line feed, vertical tab,
# form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors, whose Python may not have it; once an application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(arrears.__file__).parent
        with zipfile.ZipFile(Path(tempfile.mkdtemp(prefix="arrears-")) / "arrears_package.zip", "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        context.addPyFile(archive.filename)
        _shipped.add(context.applicationId)


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read one corpus table through Spark, from any store Spark can open."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and whole texts (null: empty) as columns ``doc_id`` and ``text``.

    All other columns are left behind, so none can clash with an operator's own.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` kept in the shared checkpoint folder, computed once.

    This cuts the lineage: later steps reread the files if an executor is lost. Spark
    removes them when nothing refers to the result any more, if told to by
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    work_dir(df.sparkSession)  # registers a local folder where none is set
    return df.checkpoint()


def stored_by(df: DataFrame, *keys: str, ordered: bool = False) -> DataFrame:
    """``stored``, dealt out by ``keys``, so that later joins on them leave ``df`` in place.

    ``ordered`` also sorts each part by them. Adaptive plans don't tell how their result is
    dealt out, so this step runs without.
    """
    conf = df.sparkSession.conf
    parts, adaptive = int(conf.get("spark.sql.shuffle.partitions")), conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dealt = df.repartition(parts, *keys)
        return stored(dealt.sortWithinPartitions(*keys) if ordered else dealt)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
