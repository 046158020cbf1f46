"""Removal of repeated lines against a plain loop over all documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from arrears.llm.repeated_lines import LineRuns, line_hashes, remove_repeated_lines

SPACES = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def cleaned(rows: list[tuple]) -> list[tuple]:
    """What remains of ``(doc_id, text)`` rows, first holders found by a dictionary."""
    first, result = {}, []
    texts = [((i is not None, i or 0), i, t or "") for i, t, *_ in rows]
    keyed = [(order, i, t, [line.strip(SPACES).translate(LOWER) for line in t.split("\n")]) for order, i, t in texts]
    for order, _, _, keys in keyed:
        for key in keys:
            first[key] = min(first.get(key, order), order)
    for order, i, text, keys in keyed:
        kept = [line for line, key in zip(text.split("\n"), keys) if len(key) < 10 or first[key] == order]
        result.append((i, len(keys), len(keys) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def result_of(docs, **options) -> list[tuple]:
    return sorted(map(tuple, remove_repeated_lines(docs, **options).collect()), key=str)


def random_texts(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    lines = ["  Terms of USE apply\t", "terms of use apply", "Ärger über ÄPFEL", "ärger über äpfel", "ÄRGER ÜBER ÄPFEL", "short",
             "ten chars!", "nine char", "", " ", "日本語のテキストはここです", "\vform feed line\f", "İstanbul is a CITY", *(f"line number {i}" for i in range(40))]
    return ["\n".join(draw.choices(lines, k=draw.randrange(12))) for _ in range(count)]


def test_random_documents(spark):
    rows = list(enumerate(random_texts(300, 5)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result_of(docs) == cleaned(rows)
    assert result_of(docs, batches=1) == cleaned(rows)
    assert result_of(docs, batches=9, runs=LineRuns(fan_out=2)) == cleaned(rows)


def test_odd_rows_and_no_rows(spark, odd_documents, odd_rows, no_documents):
    assert result_of(odd_documents) == cleaned(odd_rows)
    assert result_of(no_documents) == []


def test_deliveries_are_cleaned_against_earlier_ones(spark):
    rows, runs, found = list(enumerate(random_texts(200, 6))), LineRuns(fan_out=2), []
    for low in range(0, 200, 40):
        found += result_of(spark.createDataFrame(rows[low:low + 40], "doc_id long, text string"), runs=runs, batches=1)
    assert sorted(found, key=str) == cleaned(rows)
    assert [len(level) for level in runs.levels] == [1, 0, 1]  # five runs: one of four and one of one


def test_runs_are_joined_where_they_lie(spark):
    runs = LineRuns()
    docs = spark.createDataFrame([(1, 2, "one line of text")], "owner long, digest long, text string")
    hashes = line_hashes(docs).select("high", "low")
    runs.add(hashes)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = runs.unseen(hashes.distinct())._jdf.queryExecution().sparkPlan().toString()
        executed = runs.unseen(hashes.distinct())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    run_side = executed[executed.rindex("Scan ExistingRDD") - 60:]
    assert "Exchange" not in run_side and "Sort" not in run_side.split("Scan")[0]


def test_a_line_of_a_third_of_all_documents_is_spread(spark):
    docs = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "the same line everywhere").otherwise(
        F.concat(F.lit("a line of document "), "id")).alias("text")).withColumnRenamed("id", "doc_id")
    found = remove_repeated_lines(docs)
    assert found.agg(F.sum("n_dropped")).head()[0] == 999
    assert [r.doc_id for r in found.filter("kept = 'the same line everywhere'").collect()] == [0]
