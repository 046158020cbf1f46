"""A quality score learnt from trusted good documents and unlabelled web text.

Positive-unlabelled learning: no bad examples are needed. With the share of good
documents among all (the class prior), the risk on bad ones is the risk on unlabelled
text less that of the good part in it. That difference can't be negative, so where the
sample's estimate is, it counts as zero. The prior is estimated first: a scorer that
tells trusted from unlabelled text ranks a sample of both, and the prior is at most the
ratio of the shares above any score; the least ratio is near it.

A text is described by how often one kind of character follows another, and by how much
of it is repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import ship_package
from arrears.llm.learning import descend, drawn, text_parts

# Kinds of bytes; all others are of the first kind.
KINDS = (b"", b" ", b"\t\n\r\x0b\x0c", b"aeiouy", b"bcdfghjklmnpqrstvwxz", b"AEIOUY", b"BCDFGHJKLMNPQRSTVWXZ",
         b"0123456789", b".,;:", b"!?", b"#*$%&", b"|<>", b"'\"()[]{}", b"@=+-_/\\~^`",
         bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)))
PAIRS = len(KINDS) ** 2
FEATURES = PAIRS + 4


@dataclass(frozen=True)
class Training:
    """Trusted documents at most, unlabelled ones (about), and the descent."""

    trusted: int = 4000
    unlabelled: int = 8000
    steps: int = 400
    rate: float = 0.03
    decay: float = 1e-4


def _repetition(text: bytes) -> tuple[float, float, float]:
    """Shares of words that repeat the last one, of repeated 3-word windows and of repeated lines."""
    words, lines = text.split(), text.split(b"\n")
    again = sum(map(eq, words, words[1:])) / max(len(words), 1)
    windows = max(len(words) - 2, 0)
    different = len(set(zip(words, words[1:], words[2:])))
    return again, (windows - different) / max(windows, 1), 1 - len(set(lines)) / len(lines)


def describe(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Roots of the shares of neighbouring kinds and of repetition in each text, and its length's logarithm."""
    kind = np.zeros(256, np.int64)
    for number, members in enumerate(KINDS):
        kind[list(members)] = number
    kinds, owner = kind[data], np.repeat(np.arange(len(sizes)), sizes)
    pair = kinds[:-1] * len(KINDS) + kinds[1:] + owner[:-1] * PAIRS
    counts = np.bincount(pair[owner[:-1] == owner[1:]], minlength=len(sizes) * PAIRS).reshape(len(sizes), -1)
    text, ends = data.tobytes(), np.cumsum(sizes).tolist()
    repetition = np.array([_repetition(text[a:b]) for a, b in zip([0, *ends], ends)]).reshape(-1, 3)
    return np.concatenate([np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None]), np.sqrt(repetition),
                           np.log1p(sizes)[:, None] / 10], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Scorer:
    """A linear model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(((features - self.mean) * self.scale) @ self.weights[:-1] + self.weights[-1])


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores that rank both."""
    cuts = np.quantile(trusted, np.linspace(0, 0.9, 91))
    above = [1 - np.searchsorted(np.sort(x), cuts) / len(x) for x in (trusted, unlabelled)]
    margin = 1 / np.sqrt(len(trusted)) + 1 / np.sqrt(len(unlabelled))
    best = np.argmin((above[1] + margin) / above[0])  # the margin keeps small tails from winning by chance
    return float(np.clip(above[1][best] / above[0][best], 0.01, 0.99))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, training: Training = Training()) -> Scorer:
    """Minimise the non-negative risk of a logistic model."""
    mean = unlabelled.mean(0)
    scale = 1 / (unlabelled.std(0) + 0.02)
    good, mixed = ((np.column_stack([(x - mean) * scale, np.ones(len(x))])) for x in (trusted, unlabelled))

    def learn(good: np.ndarray, mixed: np.ndarray, prior: float | None) -> np.ndarray:
        weights = np.zeros(good.shape[1])

        def gradient(_: int) -> list[np.ndarray]:
            p, u = _sigmoid(good @ weights), _sigmoid(mixed @ weights)
            as_bad = good.T @ p / len(good)  # of the trusted, were they bad
            as_good = good.T @ (p - 1) / len(good)
            bad = mixed.T @ u / len(mixed)
            if prior is None:
                return [as_good + bad + training.decay * weights]
            risk = -np.log1p(-u.clip(max=1 - 1e-12)).mean() + prior * np.log1p(-p.clip(max=1 - 1e-12)).mean()
            rest = bad - prior * as_bad
            # Below zero the risk on bad texts is noise: only step back from it.
            return [(prior * as_good + rest if risk >= 0 else -rest) + training.decay * weights]

        descend([weights], gradient, training.steps, training.rate)
        return weights

    ranking = learn(good[::2], mixed[::2], None)
    prior = class_prior(good[1::2] @ ranking, mixed[1::2] @ ranking) if min(len(good), len(mixed)) > 1 else 0.5
    return Scorer(mean, scale, learn(good, mixed, prior), prior)


def _described(rows: DataFrame) -> DataFrame:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, sizes in text_parts(batches, "text", 1 << 20):
            flat = describe(data, sizes).astype(np.float32).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("trusted"), pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * FEATURES, flat)],
                names=["trusted", "features"])
    ship_package(rows.sparkSession)
    return rows.mapInArrow(features, "trusted boolean, features array<float>")


def train(docs: DataFrame, trusted_ids: DataFrame, training: Training = Training()) -> Scorer | None:
    """A scorer from the texts of ``trusted_ids`` and a sample of all ``docs``; none without either."""
    total, known = docs.count(), trusted_ids.count()
    ids = trusted_ids.select("doc_id").distinct().filter(drawn(F.col("doc_id"), min(1.0, 0.9 * training.trusted / max(known, 1)))
                                                         | F.lit(known <= training.trusted)).limit(training.trusted)
    # At most training.trusted ids: small enough for every executor.
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(ids.withColumn("trusted", F.lit(True))), "doc_id", "left")
    roles = F.filter(F.array(F.col("trusted"), F.when(
        drawn(F.col("doc_id"), training.unlabelled / max(total, 1)) | F.lit(total <= training.unlabelled), False)), F.isnotnull)
    sample = _described(marked.select(F.explode(roles).alias("trusted"), "text")).toArrow()
    features = np.array(sample["features"].combine_chunks().flatten()).reshape(-1, FEATURES).astype(float)
    trusted = sample["trusted"].to_numpy()
    order = np.lexsort(features.T)  # the sample's order depends on the tasks
    features, trusted = features[order], trusted[order].astype(bool)
    if not trusted.any() or trusted.all():
        return None
    return fit(features[trusted], features[~trusted], training)


def score_texts(docs: DataFrame, scorer: Scorer | None, carried: Column) -> DataFrame:
    """``carried`` and ``score`` (0 to 1, higher: better) for each row of ``docs``.

    Null texts count as empty. Without a scorer every score is 0.5. Only ``text`` is read
    for the score.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(carried.alias("carried"), F.coalesce("text", F.lit("")).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, sizes in text_parts(batches, "text", 1 << 20):
            score = scorer.score(describe(data, sizes)) if scorer else np.full(len(sizes), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("carried"), pa.array(score)], names=["carried", "score"])

    return rows.mapInArrow(scored, rows.drop("text").schema.add("score", "double"))
