from __future__ import annotations

import pytest

# Made-up rows: nulls, empty texts, a repeated row, ties and columns whose names
# the operators use themselves.
COLUMNS = "doc_id long, text string, kept string, length int"
PROSE = "the quick brown fox jumps over a lazy dog and runs far away from every angry bear in town "


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    long_text = " ".join(f"word{i} {i * 7919 % 1000}" for i in range(9000))
    return [(0, PROSE * 2, "x", 1), (1, None, None, None), (2, "", "", 0), (3, PROSE * 2, "y", 2), (3, PROSE * 2, "y", 2),
            (4, "é" * 150 + PROSE, "z", 3), (None, "short text", "w", 4), (5, long_text, "v", 5),
            (6, long_text[:30000] + " changed " + long_text[30000:], "u", 6), (7, "ü ß 日本語 \t\n", "t", 7)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
