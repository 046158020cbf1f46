"""Quality rules and secrets against row-by-row versions."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from arrears.llm import quality_rules, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_counts(spark, odd_documents, odd_rows):
    extra = [(9, "a b c a b c\na b c\n\n x # $\n x # $", None, None), (10, "one two", None, None)]
    docs = odd_documents.unionByName(spark.createDataFrame(extra, odd_documents.schema))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = docs.select("doc_id", quality_rules.measures(F.col("text")).alias("m")).select("doc_id", *(f"m.{n}" for n in names))
    want = [(r[0], *counted(r[1])) for r in odd_rows + extra]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 30, 2000) for k in (0, 1, 5, 17) if k <= n]
    got = spark.createDataFrame(cases, "n long, k long").select(
        "n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.02).alias("p")).collect()
    for n, k, p in got:
        exact = sum(math.comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(k + 1))
        assert p == 1.0 if k >= n * 0.02 else math.isclose(p, exact, rel_tol=1e-9)


def test_certified_rules_spare_good_documents(spark):
    plain = "plain words make a document " * 3 + " ".join(f"w{i}" for i in range(60))
    rows = [(i, plain + f" {i}") for i in range(4000)] + [(9000 + i, plain.replace(" ", " ## ") + f" {i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 9000).cast("int").alias("quality"))
    judged = quality_rules.judge_documents(docs, labels)
    assert judged.filter("kept").count() == 4000 and judged.filter("kept and doc_id >= 9000").count() == 0
    few = quality_rules.judge_documents(docs, labels.limit(20))  # too few to certify a cut-off
    assert few.filter("kept").count() == 4020


def test_accepted_documents_keep_their_columns(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(0, 1), (0, None), (3, 0)], "doc_id long, quality int")
    kept = quality_rules.accepted_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns and {r.doc_id for r in kept.collect()} == {5, 6}
    assert quality_rules.accepted_documents(no_documents, labels).count() == 0


def spans_of(spark, text: str) -> list[tuple[str, str]]:
    row = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secret_scan.find_secrets(row).first().secrets
    return [(secret_scan.KINDS[s.kind], text[s.start:s.end]) for s in found]


def test_secrets_by_pattern_and_entropy(spark):
    # All credentials here are made up for the test.
    assert spans_of(spark, "é password=token:abcdefghijklmnop") == []  # the failed match isn't retried
    assert spans_of(spark, "é API_KEY: 'abcdefghijkl' AKIAABCDEFGHIJKLMN 0123456789abcdef") == [
        ("assign", "API_KEY: 'abcdefghijkl"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]
    assert spans_of(spark, "see Zk3vQ9xT1mLp7RwYb2NcHd5G now") == [("entropy", "Zk3vQ9xT1mLp7RwYb2NcHd5G")]
    assert spans_of(spark, "see example3vQ9xT1mLp7RwYb2NcHd5G") == []  # on the allow-list
    assert spans_of(spark, "QZQZQZQZQZQZQZQZQZQZQZ1Z and 2024-01-01-00-00-00-000000") == []


def test_partly_named_tokens_are_reported_whole(spark):
    # Made-up access token: an account number, then random characters.
    token = "4829175630281746593-Zk3vQ9xT1mLp7RwYb2NcHd5GsJ8fUe4KaV6oXiBq"
    assert spans_of(spark, f"use {token} now") == [("hex", token[:19]), ("entropy", token)]
    assert spans_of(spark, f"token={token}") == [("assign", f"token={token}"), ("hex", token[:19])]
    row = spark.createDataFrame([(1, f"use {token} now")], "doc_id long, text string")
    assert secret_scan.redact_secrets(row).first().text == "use [SECRET] now"


def test_random_letters_are_secrets_and_compound_words_are_not(spark):
    # Made-up keys without digits.
    keys = ["ZkvQxTmLpRwYbNcHdGsJ", "qzjxkvwpmbtrhgfdclsn"]
    words = ["findCustomerByIdAndStatus", "state-of-the-art-equipment", "Donaudampfschifffahrtsgesellschaft",
             "HTTPSConnectionPoolManager", "src/main/java/org/apache", "--------------------------"]
    assert spans_of(spark, " ".join(words + keys)) == [("entropy", k) for k in keys]


def test_window_entropy(spark):
    token = "aab0c9f3d2aa77e1b4c6"
    def entropy(part: str) -> float:
        return -sum(c / len(part) * math.log2(c / len(part)) for c in Counter(part).values())
    got = spark.range(1).select(secret_scan.window_entropy(F.lit(token), secret_scan.HEX_CHARS, 8)).first()[0]
    assert math.isclose(got, max(entropy(token[i:i + 8]) for i in range(len(token) - 7)))


def test_redaction(spark, odd_documents, no_documents):
    # Made-up credential.
    row = spark.createDataFrame([(1, "é secret = token=abcdefghijklmno end")], "doc_id long, text string")
    assert secret_scan.redact_secrets(row).first().text == "é [SECRET] end"
    assert secret_scan.redact_secrets(odd_documents).exceptAll(odd_documents).count() == 0
    assert secret_scan.find_secrets(no_documents).count() == 0
