"""Lists stored in sort order, for reading them page by page.

A list is written once, cut into ranges that follow one another in its order. The row
counts of the ranges say where a page starts, so a page costs the same however deep it lies.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from arrears.sources.sinks import write_table


def write_sorted(rows: DataFrame, path: str, order: list[Column], columns: list[str]) -> None:
    """Store ``columns`` of ``rows`` in ``order``, which should leave no ties."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The generated id holds the number of the range above 33 bits for the place within it.
    placed = ordered.withColumn("_place", F.monotonically_increasing_id())
    write_table(placed.select(*columns, F.col("_place").bitwiseAND((1 << 33) - 1).alias("position"),
                              F.shiftright("_place", 33).cast(IntegerType()).alias("sort_range")),
                path, ["sort_range"])


def read_page(spark: SparkSession, path: str, schema: StructType, page: int, limit: int) -> tuple[DataFrame, int]:
    """One page of a stored list with ``page_rank`` from 1, and the length of the list.

    Only the row counts, one per range, come to the driver.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    stored = spark.read.schema(StructType([*schema.fields, StructField("position", LongType()),
                                           StructField("sort_range", IntegerType())])).parquet(path)
    first, length, on_page, ranks = (page - 1) * limit, 0, {}, []
    for number, count in sorted(map(tuple, stored.groupBy("sort_range").count().collect())):
        if length < first + limit and length + count > first:
            on_page[number] = F.col("position").between(first - length, first - length + limit - 1)
            ranks.append(F.when(F.col("sort_range") == number, F.col("position") + (length - first + 1)))
        length += count
    if not on_page:
        return stored.limit(0).select(*schema.fieldNames(), F.lit(0).alias("page_rank")), length
    here = reduce(or_, [(F.col("sort_range") == number) & inside for number, inside in on_page.items()])
    return (stored.filter(F.col("sort_range").isin(list(on_page)) & here)
            .select(*schema.fieldNames(), F.coalesce(*ranks).cast(IntegerType()).alias("page_rank"))), length
