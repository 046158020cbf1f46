"""Reading a collections table from a relational database over JDBC.

The read is split into ``num_partitions`` range queries on a numeric key
so executors fetch in parallel, and the result is cast to the declared
schema so the reports see the same types as from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.sources.schemas import KEYS, SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, name: str, lower_bound: int,
                    upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None,
                    db_table: str | None = None) -> DataFrame:
    """Read table ``name`` (or ``db_table``) in parallel ranges of its key.

    ``lower_bound`` and ``upper_bound`` only shape the ranges (rows outside
    them still land in the first or last range). Filters and projections
    applied to the result are pushed into the database queries.
    """
    column = partition_column or KEYS[name]
    df = spark.read.jdbc(url, db_table or name, column=column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])
