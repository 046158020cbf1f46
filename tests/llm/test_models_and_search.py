"""Encoding, personal data, trained models and vector search."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arrears.llm import language, personal_data, piece_encoding, queries, text_quality, vector_search


@pytest.fixture(scope="module")
def model() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_ids_equal_the_library(model):
    encoder = piece_encoding.PieceEncoder(model)
    texts = ["", " ", "  a  b ", "▁x ▁▁ y", "日本語 ﬁ \x00 😀😀  z", "<s> </s> <unk> <0x41>", "a" * 600, "\n\n\t ", "AB" * 30000]
    texts += ["".join(random.Random(i).choices("abehiklnorst éß\n☃", k=80)) for i in range(200)]
    ids, differed = encoder.encode(texts)
    assert differed == [0] * len(texts)
    assert [x.tolist() for x in ids] == encoder.library.encode(texts, add_bos=True, add_eos=True)
    words = [t.replace(" ", "▁") for t in texts if t][:40]
    assert encoder.merge_many([w[:40] for w in words]) == [encoder.merge(w[:40]) for w in words]


def test_decoding_restores_texts(odd_documents, no_documents, odd_rows, model):
    got = piece_encoding.encode_documents(odd_documents, model).collect()
    assert sorted((r.decoded for r in got)) == sorted(r[1] or "" for r in odd_rows)
    assert piece_encoding.encode_documents(no_documents, model).count() == 0


def test_patterns_match_plain_search():
    draw = random.Random(5)
    parts = ["a", "@", ".", "1", "255", "256", "-", " ", "+", "(", ")", "4111111111111111", "%", "b.c"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        found = personal_data.named_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == emails and [s[1:] for s in found if s[0] == 1] == ips, text


def test_repetition_carries_a_label(spark, no_documents):
    # Made-up phone numbers; the last text repeats one without its country code.
    rows = [(i, f"call +1 (555) 010-{1000 + i} or write, item {i} of 99, or call +1 (555) 010-{1000 + i}") for i in range(300)]
    rows.append((900, "call +1 (555) 010-4321 today. Later: 555-010-4321 again"))
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s.named for s in found[i]] == [True, True] for i in range(300))
    assert [rows[-1][1][s.start:s.end] for s in found[900]] == ["+1 (555) 010-4321", "555-010-4321"]
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_numbers_in_groups_are_found_whole():
    # Made-up phone and card numbers; the last card has a typing error.
    texts = [f"call +1 555 010 {1000 + i} or pay with 4111 1111 1111 1111, item {i} of 99, or call +1 555 010 {1000 + i}"
             for i in range(300)]
    first = "call +1 555 010 4321 today. "
    cases = {first + "Later: 555 010 4321 again": "555 010 4321", first + "Later: (555) 010-4321 again": "(555) 010-4321",
             first + "In 12 30 555 010 4321 2 times": "555 010 4321", first + "Later: 555-010-4321 5 times": "555-010-4321",
             "pay with 4111 1111 1111 1112 now": "4111 1111 1111 1112"}
    counts = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tables = personal_data.potentials([tuple(r.values()) for b in personal_data._count(iter([counts])) for r in b.to_pylist()])
    for text, want in cases.items():
        field = personal_data.Field([], [], [], [], [], [], [])
        personal_data.grow_field(field, 0, text, personal_data.named_spans(text))
        beliefs = personal_data.label_beliefs(field, tables)
        found = [text[a:b] for (_, a, b), label, telling, belief in zip(field.spans, field.labels, field.telling, beliefs)
                 if label == personal_data.NONE and telling and belief[:-1].max() >= 0.5]
        assert found == [want], text


def test_language_on_held_out_rows(spark, data_root):
    rows = queries.document_languages(spark, os.path.join(data_root, "sf0.001"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "lang")
    held = rows.filter("held_out").join(truth, "doc_id")
    assert held.filter("lang = lang_pred").count() >= 0.9 * held.count() > 0


def test_language_of_odd_rows(odd_documents, no_documents):
    network = language.ByteNetwork(["aa", "bb"], language.Training())
    got = {r.carried: (r.lang_pred, r.score) for r in language.identify(odd_documents, network, F.col("doc_id")).collect()}
    assert got[1] == got[2] == ("und", 0.0) and got[7][0] in ("aa", "bb")
    assert language.train(odd_documents.withColumn("lang", F.lit(None).cast("string"))) is None
    assert language.identify(no_documents, None, F.col("doc_id")).count() == 0


def test_quality_from_trusted_and_unlabelled_text():
    random_numbers = np.random.default_rng(6)
    good, bad = random_numbers.normal(1, 1, (4000, 5)), random_numbers.normal(-2, 1, (1200, 5))
    scorer = text_quality.fit(good[:2000], np.concatenate([good[2000:], bad]))
    assert abs(scorer.prior - 2000 / 3200) < 0.08
    assert (scorer.score(good) >= 0.5).mean() > 0.95 and (scorer.score(bad) < 0.5).mean() > 0.95


def test_quality_of_odd_rows(odd_documents, no_documents):
    scorer = text_quality.train(odd_documents, odd_documents.filter("doc_id = 0"))
    scores = [r.score for r in text_quality.score_texts(odd_documents, scorer, F.col("doc_id")).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    assert text_quality.train(no_documents, no_documents) is None


def test_vector_search_is_exact(spark):
    random_numbers = np.random.default_rng(7)
    vectors = np.concatenate([random_numbers.integers(-9, 9, (400, 6)), np.tile([3, 1, 0, 2, 1, 1], (150, 1))])
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [1.0]), (None, [1.0] * 6), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    layout = vector_search.Layout(pivots=9, members=50, queries=20, at_once=7)
    got = vector_search.best_partners(table, F.col("v"), F.col("vec_id") % 10 == 0, 5, layout).collect()
    want = [(q, rank, i, score) for q in range(0, 550, 10)
            for rank, (score, i) in enumerate(sorted(((int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q),
                                                     key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.best_partners(table.limit(0), F.col("v"), F.lit(True)).count() == 0


def test_members_go_only_to_groups_that_need_them(spark):
    draw = np.random.default_rng(3)
    centres = np.eye(6) * 500
    vectors = np.concatenate([c + draw.integers(-9, 9, (80, 6)) for c in centres])
    cell = np.repeat(np.arange(6), 80)
    radii = np.array([np.linalg.norm(vectors[cell == c] - centres[c], axis=1).max() for c in range(6)])
    sizes = np.full(6, 80)
    groups = vector_search.query_groups(centres, sizes, radii, np.array([80, 80, 10, 10, 0, 80]), radii, 5, 40)
    copies = (groups.needs * sizes).sum()
    assert len(groups.needs) == 7 and copies == 8 * 80 < 7 * len(vectors)
    for c in (0, 1, 2, 3, 5):
        asked = vector_search.needed_cells(vectors[cell == c], centres, sizes, radii, 5).any(0)
        for part in range(groups.parts[c]):
            assert not (asked & ~groups.needs[groups.first[c] + part]).any()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    layout = vector_search.Layout(pivots=12, members=50, queries=30, at_once=16)
    got = vector_search.best_partners(table, F.col("v"), F.lit(True), 3, layout).collect()
    want = [(q, rank, i, int(score)) for q in range(len(vectors)) for rank, (score, i) in enumerate(sorted(
        ((x, i) for i, x in enumerate(vectors @ vectors[q]) if i != q), key=lambda x: (-x[0], x[1]))[:3], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
