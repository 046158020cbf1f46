"""Removing long passages that occur earlier in the corpus.

A byte goes if some 100-byte string that covers it also starts earlier: in a
document with a smaller id, or earlier in the same one. Texts are compared byte by
byte, never across documents.

The suffixes that matter are sorted blockwise:

1. Texts are packed into blocks of a few MB. In each 100-byte window the smallest
   hash of its 32-byte strings is its anchor, so equal windows have equal anchors.
   Blocks exchange anchor hashes; windows whose anchor occurs once can't repeat.
   A frequent line gives many windows one anchor though their surroundings differ. So
   for anchors of many blocks, windows are told apart further: neighbours that lie up to
   35 bytes apart have 66 bytes in common, and hashes of these are exchanged as well.
2. The text around the remaining anchors goes to the bucket of its anchor's hash,
   once for each block however often it occurs there; around frequent anchors, to the bucket
   of what its windows have in common. Only where that still stands in thousands of different
   surroundings, windows go one by one, by their own hash. Equal windows meet in one bucket.
3. Each bucket sorts its suffixes to a depth of 100 bytes. The positions whose
   residue modulo 7 lies in a difference cover get ranks first. Suffixes are then
   taken one range of first bytes at a time; long ties are settled by the ranks at
   a cover position that both suffixes reach within 7 bytes. Memory stays bound by
   the bucket's text and one range.
4. Blocks learn which of their windows came earlier elsewhere, and drop them.

A passage that a third of all documents share sends one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from xxhash import xxh64_intdigest as hash_of

from arrears.llm.corpus import ship_package, stored, stored_by

DEPTH = 100
GRAM = 32
BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 18  # hashed at a time
MANY_BLOCKS = 32  # make an anchor frequent
STRETCH = 35  # neighbouring windows with a frequent anchor that travel together
MANY_PASSAGES = 4096  # different ones with the same common bytes are sent window by window
SHARES = 8  # of a bucket, compared one after the other
RANGE_ROWS = 1 << 18  # suffixes sorted at a time
PERIOD, COVER = 7, (1, 2, 4)  # every pair of residues meets COVER after the same step below 7
NO_ID = -(1 << 63)

BLOCKS = "block long, doc_ids binary, lengths binary, data binary, rows binary"
TRACES = "slice long, block long, hashes binary"
PASSAGES = "slice long, block long, docs binary, starts binary, lengths binary, data binary, shares binary, ranges binary"
REPLIES = "block long, hashes binary, frequent binary"
STRETCHES = "slice long, block long, hashes binary, passages binary"
RANGES = "block long, ranges binary"
COUNTS = "n_bytes long, n_removed long, n_spans long, kept binary"


def _table(names: str, *columns: list) -> pa.RecordBatch:
    fields = [x.split() for x in names.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in order of their ids, compressed, about BLOCK_BYTES of text a row."""
    first = TaskContext.get().partitionId() << 32
    made = 0

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        nonlocal made
        made += 1
        rows = pa.Table.from_batches(parts)
        docs = rows["doc_id"].fill_null(NO_ID).to_numpy()
        order = np.argsort(docs, kind="stable")
        rows = rows.take(order)
        texts = [t.as_buffer() for t in rows["text"]]
        carried = pa.BufferOutputStream()
        with pa.ipc.new_stream(carried, rows.select(["carried"]).schema) as stream:
            stream.write_table(rows.select(["carried"]))
        return _table(BLOCKS, [first + made], [docs[order].tobytes()],
                      [np.array([t.size for t in texts], np.int64).tobytes()],
                      [zstandard.compress(b"".join(texts), 3)], [zstandard.compress(carried.getvalue(), 1)])

    parts, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        done = 0
        while done < batch.num_rows:
            before = ends[done - 1] if done else 0
            upto = min(int(np.searchsorted(ends, before + BLOCK_BYTES - size)) + 1, batch.num_rows)
            parts.append(batch.slice(done, upto - done))
            size += int(ends[upto - 1] - before)
            done = upto
            if size >= BLOCK_BYTES:
                yield block(parts)
                parts, size = [], 0
    if parts:
        yield block(parts)


def _opened(lengths: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's bytes and the bounds of its documents."""
    bounds = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, np.int64))])
    return np.frombuffer(zstandard.decompress(data), np.uint8) if bounds[-1] else np.zeros(0, np.uint8), bounds


_RANDOM = np.random.default_rng(7)
_BYTE_HASH = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_STEPS = [(1 << i, _RANDOM.integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) for i in range(5)]


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of GRAM bytes."""
    gram = _BYTE_HASH[data]
    for width, factor in _STEPS:  # of 2, 4, ... 32 bytes
        gram = gram[:-width] * factor + gram[width:]
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0x9E3779B97F4A7C15)
    return gram


def string_hashes(data: np.ndarray, starts: np.ndarray, size: int = DEPTH) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes at ``starts``, which ascend."""
    hashes = np.empty(len(starts), np.uint64)
    for low in range(0, len(data), PART_BYTES):
        a, b = np.searchsorted(starts, [low, low + PART_BYTES])
        if b > a:
            gram, at = _grams(data[low:low + PART_BYTES + size - 1]), starts[a:b] - low
            mixed = gram[at]
            for step in (*range(GRAM, size - GRAM, GRAM), size - GRAM):
                mixed = mixed * _STEPS[0][1] + gram[at + step]
            hashes[a:b] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _each_window(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All starts of runs of windows."""
    sizes = last - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the anchor of each window of ``data``."""
    gram = _grams(data)
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)  # ties: the first
    reach, grams = 1, DEPTH - GRAM + 1
    while reach < grams:
        step = min(reach, grams - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at, gram


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first start, last start, anchor's hash and place.

    Windows are inside one document. They are taken PART_BYTES at a time, which may
    cut a run in two.
    """
    change = np.zeros(len(data) + 1, np.int8)
    fits = np.diff(bounds) >= DEPTH
    np.add.at(change, bounds[:-1][fits], 1)
    np.add.at(change, bounds[1:][fits] - DEPTH + 1, -1)
    whole = np.cumsum(change[:-1], dtype=np.int8)
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for low in range(0, len(data), PART_BYTES):
        starts = np.flatnonzero(whole[low:low + PART_BYTES])
        if len(starts):
            at, gram = _anchors(data[low:low + PART_BYTES + DEPTH - 1])
            new = np.flatnonzero((np.diff(at[starts]) != 0) | (np.diff(starts) != 1)) + 1
            first, last = starts[np.concatenate([[0], new])], starts[np.concatenate([new, [len(starts)]]) - 1]
            runs.append((first + low, last + low, gram[at[first]], at[first] + low))
    return tuple(map(np.concatenate, zip(*runs)))


def stretches(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs cut by the windows' distance from their anchor: first start, last start, hash of the common bytes.

    Equal windows lie at the same distance from their anchor, so they are in stretches with
    the same common bytes, whatever else these hold.
    """
    parts = []
    for near in range(0, DEPTH - GRAM + 1, STRETCH):
        low, high = np.maximum(first, anchor - near - STRETCH + 1), np.minimum(last, anchor - near)
        some = low <= high
        parts.append((low[some], high[some], anchor[some] - near))
    low, high, common = map(np.concatenate, zip(*parts))
    order = np.argsort(common, kind="stable")
    return low[order], high[order], string_hashes(data, common[order], DEPTH - STRETCH + 1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """One row after the other, so that only one block is open at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield [column[i].as_py() for column in batch.columns]


def _sliced(hashes: np.ndarray, slices: int) -> Iterator[tuple[int, int, int]]:
    """Slices of sorted hashes: number, from, to."""
    number = (hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(number)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(hashes)]):
        if b > a:
            yield int(number[a]), a, b


def _trace(slices: int):
    """Each block's different anchor hashes, by slice."""
    def traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lengths, data in _rows(batches):
            hashes = np.unique(anchored_runs(*_opened(lengths, data))[2])
            rows = [(s, block, hashes[a:b].tobytes()) for s, a, b in _sliced(hashes, slices)]
            if rows:
                yield _table(TRACES, *zip(*rows))
    return traces


def _trace_stretches(slices: int):
    """What the stretches of each block's frequent anchors have in common, by slice; each different one once."""
    def traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lengths, packed, frequent in _rows(batches):
            data, bounds = _opened(lengths, packed)
            first, last, hashes, anchor = anchored_runs(data, bounds)
            chosen = np.isin(hashes, np.frombuffer(b"".join(frequent), np.uint64))
            first, last, keys = stretches(data, first[chosen], last[chosen], anchor[chosen])
            text = data.tobytes()
            passages = np.fromiter((hash_of(text[a:b + DEPTH]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
            keys, passages = np.unique(np.stack([keys, passages], 1), axis=0).T
            rows = [(s, block, keys[a:b].tobytes(), passages[a:b].tobytes()) for s, a, b in _sliced(keys, slices)]
            if rows:
                yield _table(STRETCHES, *zip(*rows))
    return traces


def _shared(traces: pa.Table) -> pa.Table:
    """The hashes of one slice that several blocks have, and those of many, for each of these blocks."""
    blocks, parts = traces["block"].to_numpy(), [np.frombuffer(x, np.uint64) for x in traces["hashes"].to_pylist()]
    hashes = np.concatenate(parts)
    _, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
    times = times[number]
    ends = np.cumsum([len(p) for p in parts])
    rows = [(int(b), part[t > 1].tobytes(), part[t >= MANY_BLOCKS].tobytes())
            for b, part, t in zip(blocks, parts, np.split(times, ends[:-1]))]
    rows = [r for r in rows if r[1]]
    return pa.Table.from_batches([_table(REPLIES, *(zip(*rows) if rows else ([], [], [])))])


def _shared_stretches(traces: pa.Table) -> pa.Table:
    """The common bytes of one slice that occur again, and those with too many surroundings, by block."""
    blocks = traces["block"].to_numpy()
    parts = [np.frombuffer(x, np.uint64) for x in traces["hashes"].to_pylist()]
    passages = np.frombuffer(b"".join(traces["passages"].to_pylist()), np.uint64)
    keys, number, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    different = np.unique(np.stack([number.astype(np.uint64), passages], 1), axis=0)[:, 0].astype(np.int64)
    again, many = times > 1, np.bincount(different, minlength=len(keys)) >= MANY_PASSAGES
    rows = [(int(b), np.unique(part[again[n]]).tobytes(), np.unique(part[many[n]]).tobytes())
            for b, part, n in zip(blocks, parts, np.split(number, np.cumsum([len(p) for p in parts])[:-1]))]
    rows = [r for r in rows if r[1]]
    return pa.Table.from_batches([_table(REPLIES, *(zip(*rows) if rows else ([], [], [])))])


def _passages(slices: int):
    """Text around anchors that occur again, by slice; and what repeats within a block."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, lengths, packed, replies, frequent, common, crowded in _rows(batches):
            data, bounds = _opened(lengths, packed)
            first, last, hashes, anchor = anchored_runs(data, bounds)
            values, times = np.unique(hashes, return_counts=True)
            elsewhere = np.frombuffer(b"".join(replies or []), np.uint64)
            again = np.isin(hashes, np.union1d(values[times > 1], elsewhere))
            first, last, hashes, anchor = first[again], last[again], hashes[again], anchor[again]
            if not len(first):
                continue
            text, seen, new, copies = data.tobytes(), set(), [], []
            for i, (a, b) in enumerate(zip(first.tolist(), (last + DEPTH).tolist())):
                passage = text[a:b]
                if passage in seen:
                    copies.append((a, b))
                else:
                    seen.add(passage)
                    new.append(i)
            if copies:
                yield _table(PASSAGES, [None], [block], *[[None]] * 5, [np.array(copies, np.int64).tobytes()])
            first, last, hashes, anchor = first[new], last[new], hashes[new], anchor[new]
            often = np.isin(hashes, np.frombuffer(b"".join(frequent or []), np.uint64))
            if often.any():
                low, high, keys = stretches(data, first[often], last[often], anchor[often])
                values, times = np.unique(keys, return_counts=True)
                again = np.isin(keys, np.union1d(values[times > 1], np.frombuffer(b"".join(common or []), np.uint64)))
                single = again & np.isin(keys, np.frombuffer(b"".join(crowded or []), np.uint64))
                windows, again = np.sort(_each_window(low[single], high[single])), again & ~single
                first, last = (np.concatenate([x[~often], y[again], windows]) for x, y in ((first, low), (last, high)))
                hashes = np.concatenate([hashes[~often], keys[again], string_hashes(data, windows)])
                if not len(first):
                    continue
            order = np.argsort(hashes, kind="stable")
            first, last, hashes = first[order], last[order] + DEPTH, hashes[order]
            place = np.searchsorted(bounds, first, side="right") - 1
            docs = np.frombuffer(ids, np.int64)[place]
            rows = [(s, block, docs[a:b].tobytes(), first[a:b].tobytes(), (last - first)[a:b].tobytes(),
                     zstandard.compress(b"".join(text[x:y] for x, y in zip(first[a:b].tolist(), last[a:b].tolist())), 1),
                     (hashes[a:b] % np.uint64(SHARES)).astype(np.uint8).tobytes(), None)
                    for s, a, b in _sliced(hashes, slices)]
            yield _table(PASSAGES, *zip(*rows))
    return passages


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number, in their order as strings."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1)).copy().view(">u8")[:, 0].astype(np.uint64)


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows of keys, the first key counting most."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def cover_ranks(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Ranks of the 91-byte strings that start at cover positions (others: -1).

    Strings of 7 bytes are ranked first, then pairs of these of 14, 28, 56 and 91
    bytes. Steps are multiples of the period, so they lead from cover to cover.
    """
    at = np.flatnonzero(np.isin(np.arange(len(data)) % PERIOD, COVER))
    ranks = np.full(len(data) + DEPTH, -1, np.int64)
    ranks[at] = _ranks(words[at] >> np.uint64(8))
    for step in (7, 14, 28, 35):
        ranks[at] = _ranks(ranks[at], ranks[at + step])
    return ranks


def repeated_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each window start, in ascending order: does an equal window start before it?"""
    words = _words(data)
    ranks = cover_ranks(data, words)
    repeated = np.zeros(len(starts), bool)
    heads = words[starts]
    by_head = np.argsort(heads, kind="stable")
    new_head = np.flatnonzero(np.diff(heads[by_head])) + 1
    cuts = np.unique(new_head[np.searchsorted(new_head, np.arange(RANGE_ROWS, len(starts), RANGE_ROWS)).clip(max=len(new_head) - 1)]) if len(new_head) else new_head
    for members in np.split(by_head, cuts):  # one range of first bytes at a time
        at = starts[members]
        tail = (words[at + DEPTH - 9], data[at + DEPTH - 1])  # the 9 bytes that ranks may not reach
        short = _ranks(words[at], *tail)
        tied = np.flatnonzero(np.bincount(short)[short] > 1)
        for step in range(PERIOD):  # equal windows meet at one step at least
            here = tied[np.isin((at[tied] + step) % PERIOD, COVER)]
            same = _ranks(short[here], ranks[at[here] + step])
            earliest = np.full(len(here) and same.max() + 1, len(data))
            np.minimum.at(earliest, same, at[here])
            repeated[members[here]] |= earliest[same] < at[here]
    return repeated


def _compare(passages: pa.Table) -> pa.Table:
    """Ranges of one slice's passages, by block, whose windows start earlier elsewhere."""
    blocks = passages["block"].to_numpy()
    parts = {name: [np.frombuffer(x, np.int64) for x in passages[name].to_pylist()] for name in ("docs", "starts", "lengths")}
    docs, starts, lengths = (np.concatenate(parts[name]) for name in ("docs", "starts", "lengths"))
    block = np.repeat(blocks, [len(x) for x in parts["docs"]])
    text = b"".join(map(zstandard.decompress, passages["data"].to_pylist()))
    share = np.frombuffer(b"".join(passages["shares"].to_pylist()), np.uint8)
    ends = np.cumsum(lengths)
    order = np.lexsort((starts, block, docs))  # earliest first
    found = []
    for number in range(SHARES):  # equal windows are in the same one
        seen, new, copies = set(), [], []
        for i in order[share[order] == number].tolist():
            passage = text[ends[i] - lengths[i]:ends[i]]
            (copies if passage in seen else new).append(i)
            seen.add(passage)
        copies = np.array(copies, np.int64)
        found.append((block[copies], starts[copies], starts[copies] + lengths[copies]))
        if len(new) < 2:
            continue
        new = np.array(new)
        joined = np.frombuffer(b"".join(text[ends[i] - lengths[i]:ends[i]] for i in new), np.uint8)
        windows = lengths[new] - DEPTH + 1
        owner = np.repeat(np.arange(len(new)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        begins = (np.cumsum(lengths[new]) - lengths[new])[owner] + inside
        hit = np.flatnonzero(repeated_windows(joined, begins))
        if len(hit):
            cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)) + 1
            a, b = hit[np.concatenate([[0], cut])], hit[np.concatenate([cut, [len(hit)]]) - 1]
            source = new[owner[a]]
            found.append((block[source], starts[source] + inside[a], starts[source] + inside[b] + DEPTH))
    block, a, b = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(block, kind="stable")
    block, ranges = block[order], np.stack([a, b], 1)[order]
    cuts = np.flatnonzero(np.diff(block)) + 1
    rows = [(int(x[0]), y.tobytes()) for x, y in zip(np.split(block, cuts), np.split(ranges, cuts)) if len(x)]
    return pa.Table.from_batches([_table(RANGES, *(zip(*rows) if rows else ([], [])))])


def _without(whole_characters: bool):
    """Documents of each block without the given ranges."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for carried, lengths, packed, ranges in _rows(batches):
            data, bounds = _opened(lengths, packed)
            change = np.zeros(len(data) + 1, np.int32)
            a, b = np.frombuffer(b"".join(ranges or []), np.int64).reshape(-1, 2).T
            np.add.at(change, a, 1)
            np.add.at(change, b, -1)
            gone = np.cumsum(change[:-1]) > 0
            if whole_characters and gone.any():
                lead = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff([*lead, len(data)]))
            opens = gone & ~np.concatenate([[False], gone[:-1]])
            opens[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens))
            rest, at = data[~gone].tobytes(), bounds - removed
            counts = _table(COUNTS, np.diff(bounds), np.diff(removed), np.diff(spans),
                            [rest[x:y] for x, y in zip(at[:-1].tolist(), at[1:].tolist())])
            rows = pa.ipc.open_stream(zstandard.decompress(carried)).read_all()["carried"].combine_chunks()
            rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
            yield pa.RecordBatch.from_arrays([rows, *counts.columns], names=["carried", *counts.schema.names])
    return kept


def remove_repeats(docs: DataFrame, carried: Column | None = None, whole_characters: bool = False) -> DataFrame:
    """``carried``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    One row for each row of ``docs``; ``carried`` (by default the document's id) comes
    along unchanged. A null text counts as empty. Rows that share an id are documents of
    their own: all but one of repeated rows lose their text. Null ids come before all
    others. ``whole_characters`` also removes the rest of a UTF-8 character of which a
    byte goes, so that ``kept`` stays valid text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    carried = F.col("doc_id") if carried is None else carried
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       carried.alias("carried"))
    result = StructType([rows.schema["carried"], *DataType.fromDDL(COUNTS)])
    # None of the joins below moves the texts again.
    blocks = stored_by(rows.mapInArrow(_pack_blocks, BLOCKS), "block")
    slices = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    replies = stored(blocks.select("block", "lengths", "data").mapInArrow(_trace(slices), TRACES)
                     .groupBy("slice").applyInArrow(_shared, REPLIES)
                     .groupBy("block").agg(F.collect_list("hashes").alias("replies"),
                                           F.collect_list("frequent").alias("frequent")))
    common = (blocks.join(replies.filter(F.exists("frequent", lambda x: F.octet_length(x) > 0)), "block")
              .select("block", "lengths", "data", "frequent").mapInArrow(_trace_stretches(slices), STRETCHES)
              .groupBy("slice").applyInArrow(_shared_stretches, REPLIES)
              .groupBy("block").agg(F.collect_list("hashes").alias("common"), F.collect_list("frequent").alias("crowded")))
    passages = stored(blocks.join(replies, "block", "left").join(common, "block", "left")
                      .select("block", "doc_ids", "lengths", "data", "replies", "frequent", "common", "crowded")
                      .mapInArrow(_passages(slices), PASSAGES))
    elsewhere = passages.filter("slice is not null").groupBy("slice").applyInArrow(_compare, RANGES)
    ranges = (passages.filter("slice is null").select("block", "ranges").unionByName(elsewhere)
              .groupBy("block").agg(F.collect_list("ranges").alias("ranges")))
    return (blocks.join(ranges, "block", "left").select("rows", "lengths", "data", "ranges")
            .mapInArrow(_without(whole_characters), result))
