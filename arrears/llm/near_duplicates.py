"""Near duplicates by SimHash: documents whose 64-bit fingerprints nearly agree.

A pair of fingerprints that differs in at most 3 bits differs in at most 3 of its 8
bytes, so at least 5 positional bytes agree. The index is inverted over positional
bytes: a posting holds the fingerprints that share the bytes at four positions. The
14 sets of four positions whose numbers (0 to 7) cancel out under XOR leave, for any
3 differing positions, one set untouched: every linked pair meets in a posting.
Within a posting the shared bytes of each pair are counted, pairs below 5 are left,
and the rest are verified bit by bit. Each posting emits links that connect its
fingerprints, not all pairs.

A posting with thousands of fingerprints is split. The bits that its positions leave open are
cut into four runs, and 3 differing bits leave one run untouched: so its fingerprints go to
four finer postings each, and every linked pair still meets in one.

Equal fingerprints are one vertex, so groups of copies never grow a posting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arrears.llm.corpus import ship_package, stored

BYTES = 8
POSITION_SETS = [s for s in combinations(range(BYTES), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
CROWDED = 4096  # fingerprints; larger postings are split


def _split(mask: int) -> list[int]:
    """Four masks that each also cover a quarter of the bits that ``mask`` leaves open."""
    free = [b for b in range(64) if not mask >> b & 1]
    size = len(free) // 4
    return [mask | sum(1 << b for b in free[i:i + size]) for i in range(0, len(free), size)]


# Bits that a posting's fingerprints share: 32, 40 after one split, 46 after two.
MASKS = [[sum(255 << 8 * p for p in s) for s in POSITION_SETS]]
for _ in range(2):
    MASKS.append([finer for mask in MASKS[-1] for finer in _split(mask)])


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text: the majority of each bit over its shingles' XXH64 values.

    Words are split at ASCII white space and A-Z lower-cased; texts with fewer words
    than a shingle give one shingle, texts without words 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()] if len(words) >= shingle_words else [0]
    stops = (ends[shingle_words - 1:] - 1).tolist() if len(words) >= shingle_words else [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, carried: Column | None = None) -> DataFrame:
    """``carried`` (by default the document's id) and ``fingerprint`` (64 bits in a long) of every whole text.

    A null text counts as empty.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["carried", "fingerprint"])
    ship_package(docs.sparkSession)
    carried = F.col("doc_id").cast("long") if carried is None else carried
    rows = docs.select(carried.alias("carried"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(hashed, StructType([rows.schema["carried"], StructField("fingerprint", LongType())]))


def _postings(prints: DataFrame, depth: int) -> DataFrame:
    """Each fingerprint's postings after ``depth`` splits: number of the mask and the bits under it."""
    masks = F.array(*(F.lit(int(m)) for m in np.array(MASKS[depth], np.uint64).view(np.int64)))
    first, last = (4 * F.col("number"), 4 * F.col("number") + 3) if depth else (F.lit(0), F.lit(len(MASKS[0]) - 1))
    return (prints.select("fingerprint", F.explode(F.sequence(first, last)).alias("number"))
            .select("fingerprint", "number", F.col("fingerprint").bitwiseAND(F.get(masks, F.col("number"))).alias("bits")))


def postings(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``members`` of every posting with several fingerprints; those above ``crowded`` are split, twice at most.

    After two splits 18 bits are open, so a posting has a bounded number of different fingerprints.
    """
    key, rest, ready = ["number", "bits"], prints, []
    for depth in range(len(MASKS)):
        rest = _postings(rest, depth)
        full = stored(rest.groupBy(key).count().filter(F.col("count") > crowded).select(key)) if depth + 1 < len(MASKS) else None
        if full is None or full.isEmpty():
            ready.append(rest.withColumn("depth", F.lit(depth)))
            break
        ready.append(rest.join(full, key, "left_anti").withColumn("depth", F.lit(depth)))
        rest = rest.join(full, key, "left_semi")
    return (reduce(DataFrame.unionByName, ready).groupBy("depth", *key)
            .agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1).select("members"))


def linked_pairs(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs within ``max_bits`` bits that connect what can be connected, a forest."""
    pairs, left = [], np.sort(members)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            differing = left ^ one
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            near = shared >= BYTES - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            pairs += [(one, other) for other in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return pairs


def links(prints: DataFrame, max_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints; their components are those of all pairs."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the positional index covers at most 3 differing bits")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [p for members in batch.column(0)
                     for p in linked_pairs(members.values.to_numpy().astype(np.int64).view(np.uint64), max_bits)]
            found = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    ship_package(prints.sparkSession)
    different = stored(prints.select("fingerprint").distinct())
    return postings(different, crowded).mapInArrow(linked, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``root`` of every vertex with a link; one root for each component.

    Each round every vertex joins the least of itself and its neighbours, and the
    graph shrinks to those joined to. The order is by value and by a fresh hash in
    turn: the first ends stars at once, the second shortens any chain, so the rounds
    grow with the logarithm of the largest component.
    """
    edges, roots, turn = stored(edges), None, 0
    while not edges.isEmpty():
        order = F.xxhash64("v", F.lit(turn)) if turn % 2 else F.col("v")
        both = edges.select(F.col("a").alias("u"), F.explode(F.array("a", "b")).alias("v")).unionAll(
            edges.select(F.col("b").alias("u"), F.explode(F.array("a", "b")).alias("v")))
        joined = stored(both.groupBy("u").agg(F.min(F.struct(order.alias("o"), "v")).alias("least"))
                        .select("u", F.col("least.v").alias("to")))
        if roots is None:
            roots = joined.select(F.col("u").alias("vertex"), F.col("to").alias("root"))
        else:
            roots = stored(roots.join(joined, F.col("root") == F.col("u"), "left").select(
                "vertex", F.coalesce("to", "root").alias("root")))
        edges = stored(
            edges.join(joined.select(F.col("u").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("u").alias("b"), F.col("to").alias("y")), "b")
            .filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return roots


def _with_least(docs: DataFrame, shingle_words: int, max_bits: int, carried: Column | None = None) -> DataFrame:
    """``carried``, ``fingerprint`` and ``least``, the smallest ``carried`` among all rows linked to it."""
    prints = stored(fingerprints(docs, shingle_words, carried))
    groups = prints.groupBy("fingerprint").agg(F.min("carried").alias("least"))
    rooted = stored(groups.join(components(links(prints, max_bits)), F.col("fingerprint") == F.col("vertex"), "left")
                    .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("least"))
    return prints.join(rooted.select("fingerprint", "root").join(smallest, "root").drop("root"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    One row for each row of ``docs``. Links reach over several documents. A null or
    empty text has fingerprint 0 and is linked like any other. Null ids are never a
    component's smallest, unless it has no other (then null). Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return _with_least(docs, shingle_words, max_bits).select(
        F.col("carried").alias("doc_id"), "fingerprint", F.col("least").alias("component_id"))


def first_of_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of near duplicates.

    It is the row with the smallest id; rows without an id come last. Rows are told apart
    by id and text together, so different texts under one id are judged each on its own,
    and of repeated rows one stays. A null text counts as empty.
    """
    key = F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                                     F.coalesce("text", F.lit(""))), 256))
    carried = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("doc_id"), key.alias("row_key"))
    first = (_with_least(docs, shingle_words, max_bits, carried).filter("carried = least")
             .select(F.col("carried.row_key").alias("_row_key")).distinct())
    return (docs.withColumn("_row_key", key).join(first, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).drop("_row_key"))
