"""What the trained text models share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text; null ids are in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def drawn(doc_id: Column, share: Column | float) -> Column:
    """True for about ``share`` of the ids, always the same ones."""
    return F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1_000_000)) < F.lit(1_000_000) * share


def descend(weights: list[np.ndarray], gradient: Callable[[int], list[np.ndarray]], steps: int, rate: float) -> None:
    """Adam: ``weights`` change in place along the gradient of each step."""
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, g, m, s in zip(weights, gradient(step), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def text_parts(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about ``limit`` bytes of text at a time: the rows, all bytes, each text's size."""
    for batch in batches:
        sizes = np.fromiter((t.as_buffer().size for t in batch.column(text)), np.int64, batch.num_rows)
        part = np.cumsum(sizes) // limit
        for low, high in zip(starts := np.flatnonzero(np.diff(part, prepend=-1)), np.append(starts[1:], batch.num_rows)):
            rows = batch.slice(low, high - low)
            data = np.frombuffer(b"".join(t.as_buffer() for t in rows.column(text)), np.uint8)
            yield rows, data, sizes[low:high]
