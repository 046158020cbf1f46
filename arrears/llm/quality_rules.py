"""Quality rules whose cut-offs limit how many good documents they reject.

Every rule rejects documents whose measure lies above a cut-off. Labelled
documents serve as the holdout: for each stratum, rule and candidate cut-off the
number of good documents above it follows a binomial law, so an exact one-sided
(Clopper-Pearson) test tells whether the true rejection rate stays below the
allowed one. The tests share the error probability (Bonferroni over all strata,
rules and cut-offs), hence all chosen cut-offs hold together. A rule for which no
cut-off passes in a stratum isn't used there.

Only DataFrame expressions are used. The strata are fixed bands of document
length, so the table of cut-offs has a fixed size, however large the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import SPACES, let, stored

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Measures that the rules compare with their cut-offs.
RULES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Risk:
    """What the cut-offs guarantee.

    max_rejection: share of a stratum's good documents that all rules together
    may reject; error: probability that the guarantee fails anywhere; cutoffs:
    candidates per rule; bands: lower word counts of the strata.
    """

    max_rejection: float = 0.01
    error: float = 0.05
    cutoffs: tuple[float, ...] = (0.1, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8)
    bands: tuple[int, ...] = (0, 200, 1000)


def _repeated_words(words: Column) -> Column:
    """Words inside a 3-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash within one text: sorted with their
    positions, equal ones are neighbours.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: (
            F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.when(i > 0, F.get(ordered, i - 1)["h"]), F.lit(False))))
        return let(F.transform(same, lambda x: x["at"]), lambda at: F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda p: p + 1), F.transform(at, lambda p: p + 2)))))

    return let(F.sort_array(windows), repeated)


def measures(text: Column) -> Column:
    """The counts that the rules use, as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACES + "+"), "")

    def number(value: Column, name: str) -> Column:
        return value.cast("long").alias(name)

    def without(pattern: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))

    return let(words, lambda w: let(lines, lambda x: F.struct(
        number(F.size(w), "n_words"), number(F.char_length(F.array_join(w, "")), "word_chars"),
        number(without(SYMBOLS + "+"), "n_symbols"),
        number(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"),
        number(_repeated_words(w), "n_repeat_words"),
        number(F.size(x), "n_lines"), number(without("[A-Z]+"), "n_capitals"))))


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def band_of(words: Column, bands: tuple[int, ...]) -> Column:
    """Number of the last band that starts at or below ``words``."""
    return sum(((words >= low).cast("int") for low in bands[1:]), F.lit(0))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(at most k of n) for success probability p, exact, and 1 where k >= n p.

    The largest term is built from logarithms, the others from their ratios, so
    nothing under- or overflows.
    """
    down = F.when(k > 0, F.sequence(k, F.lit(1).cast("long"), F.lit(-1).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))
    log_choose = F.aggregate(down, F.lit(0.0), lambda s, i: s + F.log((n - i + 1) / i))
    terms = F.aggregate(
        down, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, i: let(s["term"] * i * (1 - p) / ((n - i + 1) * p),
                         lambda t: F.struct(t.alias("term"), (s["sum"] + t).alias("sum"))),
        lambda s: s["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(
        F.exp(log_choose + k * math.log(p) + (n - k) * math.log1p(-p)) * terms)


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The lowest safe cut-off per stratum and rule: ``band``, ``rule``, ``cutoff``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). A document with several
    labels is good only if all say so; null labels are ignored. Documents that the
    base rules reject take no part. Rules without a safe cut-off have no row.
    """
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .filter("quality = 1").select("doc_id"))
    holdout = measured.filter(~base_failed()).join(good, "doc_id", "left_semi")
    above = [F.count_if(F.expr(value) > cutoff).alias(f"{rule}@{i}")
             for rule, value in RULES.items() for i, cutoff in enumerate(risk.cutoffs)]
    counts = holdout.groupBy(band_of(F.col("n_words"), risk.bands).alias("band")).agg(
        F.count("*").alias("n"), *above)
    tests = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
                               F.col(f"`{rule}@{i}`").alias("rejected"))
                      for rule in RULES for i, cutoff in enumerate(risk.cutoffs)))
    share = risk.error / (len(RULES) * len(risk.cutoffs) * len(risk.bands))
    return (counts.select("band", "n", F.explode(tests).alias("t"))
            .filter(binomial_tail(F.col("n"), F.col("t.rejected"), risk.max_rejection / len(RULES)) <= share)
            .groupBy("band", F.col("t.rule").alias("rule")).agg(F.min("t.cutoff").alias("cutoff")))


def judge_rows(docs: DataFrame, labels: DataFrame, carried: Column, risk: Risk = Risk()) -> DataFrame:
    """``carried``, the measures, ``base_failed`` and ``kept`` for each row of ``docs``."""
    measured = stored(docs.select(carried.alias("carried"), F.col("doc_id"), measures(F.col("text")).alias("m"))
                      .select("carried", "doc_id", "m.*"))
    # At most one row for each band and rule, a fixed number.
    cutoffs = certified_cutoffs(measured.drop("carried"), labels, risk).collect()
    band = band_of(F.col("n_words"), risk.bands)
    above = F.lit(False)
    for row in cutoffs:
        above = above | ((band == row["band"]) & (F.expr(RULES[row["rule"]]) > row["cutoff"]))
    return measured.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~above)


def judge_documents(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept``.

    ``kept`` is false where the base rules fail or a measure exceeds its certified
    cut-off. One row for each row of ``docs``, so repeated rows repeat; a null text has
    no words and fails. An empty table gives an empty result. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return judge_rows(docs, labels, F.lit(None).cast("boolean"), risk).drop("carried")


def accepted_documents(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return judge_rows(docs, labels, F.struct("*"), risk).filter("kept").select("carried.*")
