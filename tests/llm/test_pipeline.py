"""The stages from raw documents to packed sequences, each on rows made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from arrears.llm.packing import END

COLUMNS = "doc_id long, text string, n_chars long, source string"
PASSAGE = "every copy of this passage has well over a hundred bytes, so that all but the first of them are taken out of the texts"


def documents(spark, *rows):
    return spark.createDataFrame([(i, text, len(text or ""), "made-up") for i, text in rows], COLUMNS)


def texts(docs) -> list[tuple]:
    assert docs.columns == ["doc_id", "text", "n_chars", "source"]
    rows = docs.collect()
    assert all(r.text is None or r.n_chars == len(r.text) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_different_texts_under_one_id_stay(spark):
    docs = documents(spark, (1, "one text of a few words"), (1, "something else that is not like it"), (2, "one text of a few words"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert texts(kept) == [(1, "one text of a few words"), (1, "something else that is not like it")]


def test_repeated_passages_go(spark):
    docs = documents(spark, (1, f"first {PASSAGE}"), (2, f"second {PASSAGE}"), (3, PASSAGE), (4, None))
    kept = texts(corpus_pipeline.drop_repeated_passages(spark, docs, ""))
    assert [k for k in kept if k[0] != 4] == [(1, f"first {PASSAGE}"), (2, "second")]


def test_secrets_are_hidden(spark):
    docs = documents(spark, (1, "password = abcdefgh12345678 and more"), (2, "nothing to hide"), (3, None))  # a made-up password
    kept = dict(texts(corpus_pipeline.hide_secrets(spark, docs, "")))
    assert "abcdefgh12345678" not in kept[1] and kept[1].endswith("and more") and kept[2] == "nothing to hide"


def test_sequences_hold_the_texts(spark):
    docs = documents(spark, (1, "één"), (2, "two"), (3, None))
    row, = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(bytes(row.tokens).split(END)) == sorted(["één".encode(), b"two", b"", b""])


@pytest.fixture(scope="module")
def sequences(spark, data_root):
    return corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()


def test_whole_run_returns_readable_texts(sequences):
    assert sequences
    for row in sequences:
        assert len(row.tokens) == row.n_tokens <= row.capacity
        if all(start == 0 for start in row.starts) and row.tokens.endswith(END):
            assert len(bytes(row.tokens).decode(errors="surrogateescape").split("\udcff")) == len(row.doc_ids) + 1
