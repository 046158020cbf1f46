"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window; the
highest answer of each filter in the window feeds a softmax over the languages. A text
is read in whole, window by window, and its languages' probabilities are averaged over
the windows. For prediction the filters are tabulated by byte pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import ship_package
from arrears.llm.learning import descend, drawn, text_parts

WINDOW = 256
WIDTHS = (2, 3, 4)
REACH = max(WIDTHS)
UNKNOWN = "und"


@dataclass(frozen=True)
class Training:
    """Documents per language at most (about), characters from each, and the network's size."""

    documents: int = 600
    characters: int = 1000
    embedding: int = 8
    filters: int = 8
    steps: int = 300
    batch: int = 128
    rate: float = 0.01


def windows(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each window, padded with zeros, and the text it belongs to."""
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = (np.cumsum(counts) - counts) * WINDOW
    filled = np.zeros(counts.sum() * WINDOW, np.uint8)
    filled[np.arange(len(data)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)] = data
    return filled.reshape(-1, WINDOW), owner


class ByteNetwork:
    """Embedding, filters of each width, and the softmax layer."""

    def __init__(self, languages: list[str], training: Training):
        random = np.random.default_rng(1)
        size, count = training.embedding, training.filters
        self.languages = languages
        self.embedding = random.normal(0, 0.5, (256, size)).astype(np.float32)
        self.filters = [random.normal(0, (w * size) ** -0.5, (w * size, count)).astype(np.float32) for w in WIDTHS]
        self.output = np.zeros((count * len(WIDTHS) + 1, len(languages)), np.float32)

    def fit(self, inputs: np.ndarray, labels: np.ndarray, training: Training) -> None:
        """Minimise the cross-entropy; only the position that won a pool gets a gradient."""
        random, size = np.random.default_rng(2), training.embedding

        def gradient(_: int) -> list[np.ndarray]:
            chosen = random.integers(0, len(inputs), training.batch)
            x, rows = inputs[chosen], np.arange(training.batch)
            embedded = self.embedding[x]
            pooled, won = [], []
            for width, weights in zip(WIDTHS, self.filters):
                spread = np.concatenate([embedded[:, i:WINDOW - width + 1 + i] for i in range(width)], 2)
                answers = spread @ weights
                best = answers.argmax(1)
                pooled.append(np.take_along_axis(answers, best[:, None], 1)[:, 0])
                won.append((best, spread[rows[:, None], best]))  # texts x filters x (width * size)
            features = np.maximum(np.concatenate(pooled, 1), 0)
            errors = self._probabilities(features)
            errors[rows, labels[chosen]] -= 1
            errors /= training.batch
            output = np.concatenate([features, np.ones((len(x), 1), np.float32)], 1).T @ errors
            back = (errors @ self.output[:-1].T) * (features > 0)
            at_bytes, at_filters = np.zeros_like(self.embedding), []
            for i, (width, weights, (best, spread)) in enumerate(zip(WIDTHS, self.filters, won)):
                part = back[:, i * training.filters:(i + 1) * training.filters]
                at_filters.append(np.einsum("bf,bfk->kf", part, spread))
                to_input = part[:, :, None] * weights.T[None]
                for j in range(width):
                    np.add.at(at_bytes, x[rows[:, None], best + j], to_input[:, :, j * size:(j + 1) * size])
            return [at_bytes, *at_filters, output]

        descend([self.embedding, *self.filters, self.output], gradient, training.steps, training.rate)

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.output[:-1] + self.output[-1]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Answers of all filters to each pair of bytes, as their first and as their second pair."""
        size, parts = self.embedding.shape[1], []
        for offset in (0, 2):
            single = [np.concatenate([
                self.embedding @ w[j * size:(j + 1) * size] if j < width else np.zeros((256, w.shape[1]), np.float32)
                for width, w in zip(WIDTHS, self.filters)], 1) for j in (offset, offset + 1)]
            parts.append((single[0][:, None] + single[1][None]).reshape(65536, -1))
        return parts[0], parts[1]

    def predict(self, inputs: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probabilities of each window's languages."""
        pairs = inputs[:, :-1].astype(np.uint16) << 8 | inputs[:, 1:]
        pooled = [(tables[0][p[:, :-2]] + tables[1][p[:, 2:]]).max(1) for p in np.array_split(pairs, len(pairs) // 32 + 1)]
        return self._probabilities(np.maximum(np.concatenate(pooled), 0))


def train(docs: DataFrame, training: Training = Training()) -> ByteNetwork | None:
    """A network for the ``lang`` values of ``docs``; none if no row has a text and a language.

    It learns from an excerpt of about ``training.documents`` documents per language.
    """
    labelled = docs.filter("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.coalesce(*(F.when(F.col("lang") == lang, min(1.0, training.documents / n)) for lang, n in counts.items()))
    spare = F.greatest(F.char_length("text") - training.characters, F.lit(0)) + 1
    sample = labelled.filter(drawn(F.col("doc_id"), share) | F.lit(sum(counts.values()) <= training.documents)).select(
        "lang", F.substring("text", F.pmod(F.xxhash64("doc_id"), spare).cast("int") + 1, F.lit(training.characters)).alias("text")
    ).orderBy("lang", "text").toPandas()
    texts = [t.encode() for t in sample["text"]]
    inputs, owner = windows(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))
    languages = sorted(set(sample["lang"]))
    network = ByteNetwork(languages, training)
    network.fit(inputs, np.searchsorted(languages, sample["lang"])[owner], training)
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, carried: Column) -> DataFrame:
    """``carried``, ``lang_pred`` and its probability ``score`` for each row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0, as is every text
    without a network. Only ``text`` is read for the prediction.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(carried.alias("carried"), F.coalesce("text", F.lit("")).alias("text"))
    schema = rows.drop("text").schema.add("lang_pred", "string").add("score", "double")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network and network.tables()
        for batch, data, sizes in text_parts(batches, "text", 1 << 20):
            language, score = np.full(len(sizes), UNKNOWN, object), np.zeros(len(sizes))
            letters = pc.match_substring_regex(batch.column("text"), r"\pL").to_numpy(zero_copy_only=False)
            if network and letters.any():
                inputs, owner = windows(data, sizes)
                total = np.zeros((len(sizes), len(network.languages)))
                np.add.at(total, owner, network.predict(inputs, tables))
                total /= np.maximum(np.bincount(owner, minlength=len(sizes)), 1)[:, None]
                language[letters] = np.array(network.languages, object)[total.argmax(1)][letters]
                score[letters] = total.max(1)[letters].clip(0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("carried"), pa.array(language, pa.string()), pa.array(score)],
                                             names=["carried", "lang_pred", "score"])

    return rows.mapInArrow(predicted, schema)
