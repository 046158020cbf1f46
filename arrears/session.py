"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session zone (all stored times are
# zone-free), adaptive execution for runtime join selection, partition
# coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "arrears", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name shared
    storage. Only when it is unset (local runs and tests) is a fresh local
    folder created and registered as the context's checkpoint folder (the
    setting itself cannot change at run time). Executors on other machines
    would not see such a folder, so a cluster without the setting is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        registered = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = registered.get() if registered.isDefined() else None
    if not current:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name shared storage on {master}")
        current = tempfile.mkdtemp(prefix="arrears-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")
