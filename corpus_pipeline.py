"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept and applies one operator; its result is
written as Parquet and read again before the next stage starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.corpus import read_corpus
from arrears.llm.near_duplicates import first_of_near_duplicates
from arrears.llm.packing import byte_tokens, pack_documents
from arrears.llm.quality_rules import accepted_documents
from arrears.llm.repeats import remove_repeats
from arrears.llm.secret_scan import redact_secrets
from arrears.session import work_dir


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the length of the present text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and short texts fail them."""
    return accepted_documents(docs, read_corpus(spark, data_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group; different texts under one id stay apart."""
    return first_of_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that occur earlier; documents that lose all their text go."""
    cut = remove_repeats(docs, F.struct(*(c for c in docs.columns if c != "text")), whole_characters=True)
    rest = cut.filter("n_removed = 0 or n_removed < n_bytes").select(
        "carried.*", F.col("kept").cast("string").alias("text"))
    return with_length(rest.select(docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with a mark in place of each secret."""
    return with_length(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of byte tokens with an end mark after each document."""
    return pack_documents(docs, byte_tokens(F.col("text")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_corpus(spark, data_dir)
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
