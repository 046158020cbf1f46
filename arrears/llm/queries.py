"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import (language, near_duplicates, packing, personal_data, piece_encoding, quality_rules,
                         repeated_lines, repeats, secret_scan, text_quality, vector_search, whitening)
from arrears.llm.corpus import read_corpus
from arrears.llm.learning import fold


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether the rules keep it."""
    judged = quality_rules.judge_documents(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_lines", "n_capitals")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest and all spans."""
    found = secret_scan.find_secrets(read_corpus(spark, data_dir))
    named = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.PATTERNS))
    counts = [secret_scan.count_of(F.col("secrets"), k).alias(f"n_{kind}")
              for k, kind in enumerate(secret_scan.KINDS)]
    return found.select(
        "doc_id", *counts[:3], F.sha2(secret_scan.span_text(named), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"), counts[3])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses as passages that occur earlier, and a digest of the rest."""
    return repeats.remove_repeats(read_corpus(spark, data_dir)).select(
        F.col("carried").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier one has them, and a digest of the rest."""
    return repeated_lines.remove_repeated_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = near_duplicates.near_duplicates(read_corpus(spark, data_dir), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of byte tokens, with an end mark for each."""
    return packing.pack_documents(read_corpus(spark, data_dir), packing.byte_tokens(F.col("text")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of their decoding.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_documents(read_corpus(spark, data_dir), model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "n_differing")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs, held_out = read_corpus(spark, data_dir), fold(F.col("doc_id"), 4) == 2
    network = language.train(docs.filter(~held_out & F.col("doc_id").isNotNull()))
    return language.identify(docs, network, F.struct("doc_id", held_out.alias("held_out"))).select(
        "carried.*", "lang_pred", "score")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out of the training."""
    docs, held_out = read_corpus(spark, data_dir), fold(F.col("doc_id"), 5) == 0
    seen = ~held_out & F.col("doc_id").isNotNull()
    good = read_corpus(spark, data_dir, "labels").filter(seen & (F.col("quality") == 1))
    scorer = text_quality.train(docs.filter(seen), good)
    scores = text_quality.score_texts(docs, scorer, F.struct("doc_id", held_out.alias("held_out")))
    return scores.select("carried.*", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of what patterns found, all spans."""
    found = personal_data.find_personal_data(read_corpus(spark, data_dir))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def named(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["named"] & (s["kind"] == kind))).cast("long")

    return found.select("doc_id", *(named(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)),
                        F.sha2(listed(F.filter("spans", lambda s: s["named"])), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every 50th one."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    return vector_search.best_partners(
        read_corpus(spark, data_dir, "embeddings").filter(F.forall("embedding", lambda x: (
            x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))),
        whole, F.col("vec_id") % 50 == 0, k=5)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 leading whitened components of every vector, one row for each."""
    finite = F.filter("embedding", lambda c: ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    found = whitening.whiten(read_corpus(spark, data_dir, "embeddings"), F.when(F.size(finite) == F.size("embedding"), whole))
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return found.vectors.select("vec_id", F.col("deviation").cast("long"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
