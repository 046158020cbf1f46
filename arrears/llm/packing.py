"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing with bins of variable capacity: the longest piece goes first,
into the open bin that it fills best. If none has room, a bin opens at the capacity
that costs least for each token, among those that hold the piece. Which capacities
may open decides how well short pieces fill up later, so each shard is packed once
for every smallest permitted opening and the cheapest result stays, after every bin
has been downsized to the smallest capacity that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import ship_package, stored

SEQUENCES = ("sequence_id long, capacity long, n_tokens long, "
             "doc_ids array<long>, starts array<long>, lengths array<long>, tokens binary")
END = b"\xff"  # no UTF-8 text has this byte


@dataclass(frozen=True)
class Bins:
    """Permitted lengths, and a sequence's cost: length, attention's square, a fixed part."""

    capacities: tuple[int, ...] = (2048, 4096, 8192, 16384)
    attention: float = 1 / 16384
    fixed: float = 256.0
    shard_pieces: int = 4096

    def cost(self, capacity: int) -> float:
        return capacity + self.attention * capacity ** 2 + self.fixed


def best_fit(lengths: list[int], bins: Bins) -> tuple[list[int], list[int]]:
    """Bin of each piece (lengths in descending order) and each bin's final capacity."""
    best = None
    for smallest in bins.capacities:
        opening = [c for c in bins.capacities if c >= smallest]
        room: list[int] = []  # different free spaces of open bins, ascending
        having: dict[int, list[int]] = {}
        used, placed = [], []
        for length in lengths:
            i = bisect_left(room, length)
            if i < len(room):
                free = room[i]
                number = having[free].pop()
                if not having[free]:
                    del having[free], room[i]
            else:
                free = min((c for c in opening if c >= length), key=lambda c: bins.cost(c) / c)
                number = len(used)
                used.append(0)
            used[number] += length
            placed.append(number)
            free -= length
            if free:
                if free not in having:
                    having[free] = []
                    insort(room, free)
                having[free].append(number)
        sizes = [bins.capacities[bisect_left(bins.capacities, n)] for n in used]
        total = sum(map(bins.cost, sizes))
        if best is None or total < best[0]:
            best = total, placed, sizes
    return best[1], best[2]


def byte_tokens(text: Column) -> Column:
    """A text's UTF-8 bytes and the end mark; null counts as empty."""
    return F.concat(F.coalesce(text, F.lit("")).cast("binary"), F.lit(END))


def pack_documents(docs: DataFrame, tokens: Column, width: int = 1, bins: Bins = Bins()) -> DataFrame:
    """Sequences of tokens; every token of every document is in one.

    ``tokens`` holds a document's tokens in binary form, ``width`` bytes each; documents
    for which it is null or empty are in no sequence. Documents longer than the largest
    capacity are cut into pieces of that length and a rest. Pieces are dealt at random into
    shards of about ``shard_pieces``, which are packed independently. ``doc_ids``, ``starts``
    and ``lengths`` (in tokens) name the pieces in order. Repeated rows are packed as often as
    they occur; null ids stay null; other columns are ignored. No documents give no sequences.
    """
    ship_package(docs.sparkSession)
    longest = bins.capacities[-1]
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tokens.alias("all")).filter(F.octet_length("all") > 0)
    starts = F.sequence(F.lit(0), F.octet_length("all") - 1, F.lit(longest * width))
    cut = F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring("all", at + 1, F.lit(longest * width)).alias("tokens")))
    pieces = stored(
        whole.select("doc_id", F.explode(cut).alias("piece"))
        .select("doc_id", (F.col("piece.at") / width).cast("long").alias("start"),
                (F.octet_length("piece.tokens") / width).cast("long").alias("length"), "piece.tokens",
                F.monotonically_increasing_id().alias("row")))
    shards = -(-pieces.count() // bins.shard_pieces)

    def packed(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        placed, sizes = best_fit(table["length"].to_pylist(), bins)
        order = np.argsort(placed, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(placed))]).astype(np.int32)
        table = table.take(order).combine_chunks()
        lists = [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in ("doc_id", "start", "length")]
        counts = np.add.reduceat(table["length"].to_numpy(), ends[:-1])
        joined = b"".join(t.as_buffer() for t in table["tokens"])
        bounds = np.concatenate([[0], np.cumsum(counts * width)]).tolist()
        return pa.Table.from_arrays(
            [pa.array((shard << 32) + np.arange(len(sizes))), pa.array(sizes, pa.int64()), pa.array(counts), *lists,
             pa.array([joined[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
            names=["sequence_id", "capacity", "n_tokens", "doc_ids", "starts", "lengths", "tokens"])

    return (pieces.select(F.pmod(F.xxhash64("row"), F.lit(max(shards, 1))).alias("shard"), "doc_id", "start", "length", "tokens")
            .groupBy("shard").applyInArrow(packed, SEQUENCES))
