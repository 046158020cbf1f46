"""Near duplicates, repeated passages and packing against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from arrears.llm import near_duplicates, packing, repeats


def without_repeats(rows: list[tuple[int, bytes]]) -> list[tuple[int, int, int, bytes]]:
    seen, result = set(), []
    for doc, data in sorted(rows, key=lambda r: r[0]):
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        result.append((doc, sum(gone), spans, bytes(x for x, y in zip(data, gone) if not y)))
    return result


def removed(docs) -> list[tuple]:
    return sorted((r.carried, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_brute_force(spark, seed):
    draw = random.Random(seed)
    passages = ["".join(draw.choices("abcdefgh é", k=draw.choice([60, 99, 100, 101, 180, 400]))) for _ in range(12)]
    texts = ["".join(draw.choice(passages) if draw.random() < 0.6 else "".join(draw.choices("xyzw ", k=draw.randrange(80)))
                     for _ in range(draw.randrange(8))) for _ in range(60)] + ["a" * 700, "ab" * 300, "a" * 130, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert removed(docs) == without_repeats([(i, t.encode()) for i, t in enumerate(texts)])


def texts_with_a_frequent_line(count: int) -> list[str]:
    draw = random.Random(8)
    line = "".join(draw.choices("abcdefgh ", k=95))
    around = ["".join(draw.choices("klmnopqrst", k=150)) for _ in range(count)]
    return [x[:75] + line + x[75:] for x in around]


def sent_passages(texts: list[bytes]) -> list[dict]:
    """What blocks of one text each send to be compared, by the steps of the operator."""
    def shared(traces, compared) -> dict[int, dict]:
        replies = defaultdict(lambda: {"hashes": [], "frequent": []})
        by_slice = pa.Table.from_batches(traces)
        for number in by_slice["slice"].unique():
            for row in compared(by_slice.filter(pc.equal(by_slice["slice"], number))).to_pylist():
                replies[row["block"]]["hashes"].append(row["hashes"])
                replies[row["block"]]["frequent"].append(row["frequent"])
        return replies

    def batch(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[str(i) for i in range(len(columns))])

    numbers, data = list(range(len(texts))), [zstandard.compress(t) for t in texts]
    lengths, ids = ([np.array([x], np.int64).tobytes() for x in column] for column in (map(len, texts), numbers))
    anchors = shared(repeats._trace(1 << 20)(iter([batch(numbers, lengths, data)])), repeats._shared)
    frequent = [anchors[i]["frequent"] for i in numbers]
    common = shared(repeats._trace_stretches(1 << 20)(iter([batch(numbers, lengths, data, frequent)])), repeats._shared_stretches)
    assert len(anchors) == len(texts) and any(map(any, frequent))
    sent = repeats._passages(1 << 20)(iter([batch(
        numbers, ids, lengths, data, [anchors[i]["hashes"] for i in numbers], frequent,
        [common[i]["hashes"] for i in numbers], [common[i]["frequent"] for i in numbers])]))
    return [row for rows in sent for row in rows.to_pylist()]


def test_a_frequent_line_gathers_few_passages(monkeypatch):
    monkeypatch.setattr(repeats, "MANY_PASSAGES", 32)
    gathered = Counter()
    for row in sent_passages([t.encode() for t in texts_with_a_frequent_line(40)]):
        gathered[row["slice"]] += len(row["docs"]) // 8
    assert max(gathered.values(), default=0) < repeats.MANY_BLOCKS


def test_windows_of_crowded_passages_meet_again(monkeypatch):
    monkeypatch.setattr(repeats, "MANY_PASSAGES", 8)
    texts = [t.encode() for t in texts_with_a_frequent_line(40)]
    texts += [texts[3][70:175], texts[5][:171] + b"z" * 20, texts[9]]
    gone, slices = defaultdict(set), defaultdict(list)
    for row in sent_passages(texts):
        slices[row["slice"]].append(row)
    for rows in slices.values():
        for found in repeats._compare(pa.Table.from_pylist(rows)).to_pylist():
            for a, b in np.frombuffer(found["ranges"], np.int64).reshape(-1, 2).tolist():
                gone[found["block"]].update(range(a, b))
    assert [(i, len(gone[i])) for i in range(len(texts))] == [r[:2] for r in without_repeats(list(enumerate(texts)))]


def test_frequent_passages_travel_in_one_piece():
    draw = random.Random(9)
    passage = "".join(draw.choices("abcdefgh ", k=2000))
    sent = sent_passages([("".join(draw.choices("klmnopqrst", k=50)) + passage).encode() for _ in range(40)])
    size = sum(np.frombuffer(row["lengths"], np.int64).sum() for row in sent)
    assert 40 * len(passage) < size < 6 * 40 * len(passage)


def test_stretches_hold_every_window():
    data = np.frombuffer("".join(random.Random(2).choices("ab", k=5000)).encode(), np.uint8)
    first, last, _, anchor = repeats.anchored_runs(data, np.array([0, 2000, 2050, 5000]))
    low, high, _ = repeats.stretches(data, first, last, anchor)
    assert sorted(repeats._each_window(low, high)) == sorted(repeats._each_window(first, last)) == [*range(1901), *range(2050, 4901)]
    assert (high - low).max() < repeats.STRETCH


def test_repeats_around_a_frequent_line(spark):
    texts = texts_with_a_frequent_line(40)
    texts += [texts[3][70:175], texts[5][:171] + "z" * 20, texts[7] * 2]
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), 43)
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # a block for each text
    assert removed(docs) == without_repeats([(i, t.encode()) for i, t in enumerate(texts)])


def test_repeats_on_odd_rows(odd_documents, no_documents):
    rows = repeats.remove_repeats(odd_documents, F.struct("doc_id", "kept"), whole_characters=True).collect()
    assert len(rows) == 10
    assert sorted(r.n_removed == r.n_bytes for r in rows if r.carried.doc_id == 3) == [True, True]  # copies of document 0
    for row in rows:
        bytes(row.kept).decode()
    assert repeats.remove_repeats(no_documents).count() == 0


def test_every_near_pair_shares_a_posting():
    draw = random.Random(3)
    for _ in range(300):
        one = draw.getrandbits(64)
        other = one ^ sum(1 << b for b in draw.sample(range(64), 3))
        same = [p for p in range(8) if one >> 8 * p & 255 == other >> 8 * p & 255]
        assert any(set(s) <= set(same) for s in near_duplicates.POSITION_SETS)


def test_fingerprint():
    shingles = ["a b c", "b c a", "c a b"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert near_duplicates.simhash(b"A b\tC a\nB", 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert near_duplicates.simhash(b" \n", 3) == 0 and near_duplicates.simhash(b"A b", 3) == xxhash.xxh64_intdigest("a b", 42)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(4)
    order = draw.sample(range(1000), 60)
    edges = list(zip(order, order[1:40])) + [(order[45], x) for x in order[46:]]
    got = {r.vertex: r.root for r in near_duplicates.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({got[x] for x in order[:40]}) == 1 and len({got[x] for x in order[45:]}) == 1 and got[order[0]] != got[order[45]]


def test_near_duplicates_match_all_pairs(odd_documents, no_documents, odd_rows):
    prints = [(r[0], near_duplicates.simhash((r[1] or "").encode(), 3)) for r in odd_rows]
    values = np.array([p for _, p in prints], np.uint64)
    group = list(range(len(prints)))
    for _ in prints:
        for i, value in enumerate(values):
            for j in np.flatnonzero(np.bitwise_count(values ^ value) <= 3):
                group[i] = group[j] = min(group[i], group[j])
    least = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    want = [(d, least[g]) for (d, _), g in zip(prints, group)]
    got = [(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(odd_documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_crowded_postings_are_split_and_lose_no_link(spark):
    draw = np.random.default_rng(5)
    few = draw.integers(0, 1 << 32, 3000, np.uint64)  # the upper four bytes are the same in all
    near = few[:1500] ^ (np.uint64(1) << draw.integers(0, 32, 1500, np.uint64)) ^ (np.uint64(1) << draw.integers(0, 32, 1500, np.uint64))
    values = np.unique(np.concatenate([few, near]))
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    sizes = [len(r.members) for r in near_duplicates.postings(prints, 200).collect()]
    assert max(sizes) <= 200

    def groups(crowded: int) -> set[frozenset]:
        found = defaultdict(set)
        for r in near_duplicates.components(near_duplicates.links(prints, 3, crowded)).collect():
            found[r.root].add(r.vertex)
        return set(map(frozenset, found.values()))

    assert groups(200) == groups(10_000) and len(groups(200)) > 1000


def test_one_document_of_each_group_stays(spark):
    one, other, third = "a b c d e f", "quite another text than that", "and a third text that has no id"
    rows = [(1, one, "x"), (1, other, "y"), (2, one, "z"), (1, one, "x"), (None, third, "v"), (None, third, "v"), (None, one, "w"), (4, None, "u"), (5, "", "t")]
    kept = near_duplicates.first_of_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, carried string"))
    assert kept.columns == ["doc_id", "text", "carried"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one, "x"), (1, other, "y"), (None, third, "v"), (4, None, "u")], key=str)


def test_packing_places_every_token(odd_documents, no_documents, odd_rows):
    bins = packing.Bins(capacities=(64, 256, 1024), shard_pieces=20)
    texts = [(r[0], (r[1] or "").encode() + packing.END) for r in odd_rows]
    for width in (1, 4):
        tokens = packing.byte_tokens(F.col("text"))
        if width == 4:
            tokens = F.unhex(F.regexp_replace(F.hex(tokens), "(..)", "$1000000"))
        placed = []
        for row in packing.pack_documents(odd_documents, tokens, width, bins).collect():
            assert row.n_tokens == sum(row.lengths) <= row.capacity in bins.capacities
            assert row.capacity == min(c for c in bins.capacities if c >= row.n_tokens)
            assert len(row.tokens) == width * row.n_tokens
            ends = np.cumsum(row.lengths)
            placed += [(d, s, bytes(row.tokens[width * (e - n):width * e:width])) for d, s, n, e in zip(row.doc_ids, row.starts, row.lengths, ends)]
        want = [(d, s, text[s:s + 1024]) for d, text in texts for s in range(0, len(text), 1024)]
        assert sorted(placed, key=str) == sorted(want, key=str)
    assert packing.pack_documents(no_documents, packing.byte_tokens(F.col("text")), bins=bins).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_packing_costs_at_most_any_single_opening(seed):
    draw, bins = random.Random(seed), packing.Bins(capacities=(8, 16, 32))
    lengths = sorted((draw.randint(1, 32) for _ in range(60)), reverse=True)
    placed, sizes = packing.best_fit(lengths, bins)
    cost = sum(map(bins.cost, sizes))
    for smallest in bins.capacities:  # plain best fit with one way to open bins
        free, used = [], []
        for n in lengths:
            fitting = [i for i, room in enumerate(free) if room >= n]
            if not fitting:
                free.append(min((c for c in bins.capacities if c >= max(n, smallest)), key=lambda c: bins.cost(c) / c))
                used.append(0)
                fitting = [len(free) - 1]
            best = min(fitting, key=free.__getitem__)
            free[best] -= n
            used[best] += n
        assert cost <= sum(bins.cost(min(c for c in bins.capacities if c >= u)) for u in used) + 1e-6
    assert [sum(n for n, p in zip(lengths, placed) if p == b) <= c for b, c in enumerate(sizes)] == [True] * len(sizes)
