"""Exact search for the vectors with the highest inner products, as a Voronoi kNN join.

Pivots divide the vectors into cells. Each cell's summary is its size and its radius,
the largest distance of a member from the pivot. For a query q, all products with
members of a cell lie within |q| times the radius of the product with its pivot. Cells
whose upper bound is below what other cells are sure to offer can't matter; a query is
copied to the remaining ones only, where blocks of members are searched by matrix
products. Queries are grouped by their own cells; the distances between pivots and the radii
bound what a whole group can need, and members are copied to the groups that may need them
only. Large cells are cut into several blocks, so one frequent vector doesn't fill a task,
and their queries into several groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.corpus import ship_package, stored

CELLS = "vec_id long, vector array<double>, is_query boolean, cell int, distance double"
ROUTED = "block long, is_query boolean, vec_id long, vector array<double>"
BEST = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class Layout:
    """Number of pivots, members of a block, queries of a group."""

    pivots: int = 64
    members: int = 8192
    queries: int = 32768
    at_once: int = 256


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _lists(vectors: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(vectors).ravel())


def _may_hold_best(middle: np.ndarray, reach: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Which cells (columns) may hold one of the ``k`` best, if products lie within ``reach`` of ``middle``."""
    lower = np.where(sizes > 0, middle - reach, -np.inf)
    order = np.argsort(-lower, axis=1)
    enough = np.cumsum(sizes[order], axis=1) > k  # one of them may be the query itself
    at = np.where(enough.any(1), enough.argmax(1), len(sizes) - 1)
    sure = np.take_along_axis(lower, np.take_along_axis(order, at[:, None], 1), 1)
    sure[~enough.any(1)] = -np.inf
    slack = 1e-9 * (np.abs(middle) + reach + 1)
    return (middle + reach + slack >= sure) & (sizes > 0)


def needed_cells(queries: np.ndarray, pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """Which cells (columns) may hold one of the ``k`` best partners of each query."""
    return _may_hold_best(queries @ pivots.T, np.linalg.norm(queries, axis=1)[:, None] * radii, sizes, k)


@dataclass(frozen=True)
class Groups:
    """Groups of queries: the first group of each cell's queries, how many share them, and
    which cells (columns) each group may need."""

    first: np.ndarray
    parts: np.ndarray
    needs: np.ndarray


def query_groups(pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, asked: np.ndarray, reach: np.ndarray,
                 k: int, most: int) -> Groups:
    """Group the queries of near cells up to ``most``; cells with more get several groups.

    ``asked`` and ``reach`` are the number of queries in each cell and their largest distance
    from its pivot. A product of any such query with any member of another cell differs from
    that of the two pivots by at most what the distances allow, so a group's bounds hold for
    each of its queries.
    """
    middle, norms = pivots @ pivots.T, np.linalg.norm(pivots, axis=1)
    slack = reach[:, None] * norms + (norms + reach)[:, None] * radii
    needs = _may_hold_best(middle, slack, sizes, k) if len(pivots) else np.zeros((0, 0), bool)
    first, parts, rows, room = np.zeros(len(pivots), np.int64), np.ones(len(pivots), np.int64), [], 0
    left, at = set(np.flatnonzero(asked).tolist()), 0
    while left:
        at = min(left, key=lambda cell: (((pivots[cell] - pivots[at]) ** 2).sum(), cell))
        left.remove(at)
        if asked[at] <= room:
            rows[-1], room = rows[-1] | needs[at], room - asked[at]
            first[at] = len(rows) - 1
        else:
            first[at], parts[at] = len(rows), -(-asked[at] // most)
            rows += [needs[at]] * int(parts[at])
            room = most - asked[at] if parts[at] == 1 else 0
    return Groups(first, parts, np.array(rows, bool).reshape(len(rows), len(pivots)))


def top_of_block(queries: np.ndarray, query_ids: np.ndarray, members: np.ndarray, ids: np.ndarray, k: int,
                 at_once: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best members for each query but itself; ties go to smaller ids."""
    found = []
    for low in range(0, len(queries), at_once):
        own = query_ids[low:low + at_once]
        scores = queries[low:low + at_once] @ members.T
        scores[own[:, None] == ids] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(own), -np.inf)
        row, column = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
        value = scores[row, column]
        order = np.lexsort((ids[column], -value, row))
        row, column, value = row[order], column[order], value[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((own[row[rank < k]], ids[column[rank < k]], value[rank < k].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def best_partners(vectors: DataFrame, vector: Column, is_query: Column, k: int = 5, layout: Layout = Layout()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best partners.

    ``vector`` holds whole numbers as doubles; products are exact below 2^53. Partners are
    all vectors but those with the query's own id; with fewer than ``k`` all are returned.
    Null vectors, those with null or non-finite parts, null ids and vectors of another
    length than most take no part; rows with the same id and vector count once. Other columns
    are ignored. No vectors give no rows.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)).filter(finite)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.filter(F.size("vector") == (lengths[0]["n"] if lengths else 0)).distinct()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(layout.pivots).collect()
    pivots = np.array([r["vector"] for r in sample], float).reshape(len(sample), -1 if sample else 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                cell = np.argmin((pivots ** 2).sum(1) - 2 * x @ pivots.T, axis=1)
                distance = np.linalg.norm(x - pivots[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "vector", "is_query", "cell", "distance"])

    celled = stored(rows.mapInArrow(assign, CELLS))
    sizes, asked = np.zeros((2, len(pivots)), np.int64)
    radii, reach = np.zeros((2, len(pivots)))
    for r in celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"),
                                        F.count_if("is_query").alias("asked"),
                                        F.max(F.when(F.col("is_query"), F.col("distance"))).alias("reach")
                                        ).collect():  # a row for each pivot
        at = r["cell"]
        sizes[at], radii[at], asked[at], reach[at] = r["n"], r["radius"], r["asked"], r["reach"] or 0.0
    groups = query_groups(pivots, sizes, radii, asked, reach, k, layout.queries)
    count = len(groups.needs)
    blocks = -(-sizes // layout.members)
    first = np.cumsum(blocks) - blocks

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members to their block, for each group that may need them; queries to the blocks of needed cells."""
        for whole in batches:
            for low in range(0, whole.num_rows, 1024):
                batch = whole.slice(low, 1024)
                ids, x = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
                mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                cell = batch.column("cell").to_numpy()
                block = first[cell] + mixed % blocks[cell]
                for group in range(count):
                    here = np.flatnonzero(groups.needs[group, cell])
                    if len(here):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(block[here] * count + group), pa.array(np.zeros(len(here), bool)),
                             pa.array(ids[here]), _lists(x[here])], names=["block", "is_query", "vec_id", "vector"])
                asks = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
                if len(asks):
                    needed = np.repeat(needed_cells(x[asks], pivots, sizes, radii, k), blocks, axis=1)
                    query, target = np.nonzero(needed)
                    query = asks[query]
                    group = groups.first[cell[query]] + mixed[query] // 7 % groups.parts[cell[query]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(target * count + group), pa.array(np.ones(len(query), bool)),
                         pa.array(ids[query]), _lists(x[query])], names=["block", "is_query", "vec_id", "vector"])

    def solve(table: pa.Table) -> pa.Table:
        asks = table["is_query"].to_numpy()
        ids, x = table["vec_id"].to_numpy(), _matrix(table["vector"])
        if asks.any() and not asks.all():
            best = top_of_block(x[asks], ids[asks], x[~asks], ids[~asks], k, layout.at_once)
        else:
            best = (np.zeros(0, np.int64),) * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best)))

    best = celled.mapInArrow(route, ROUTED).groupBy("block").applyInArrow(solve, BEST)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
