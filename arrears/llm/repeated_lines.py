"""Removing lines that an earlier document already has, batch after batch.

The memory of all lines seen so far is a set of runs: tables of line hashes, each sorted
and dealt out by hash. A new batch is looked up by merge joins, which leave the runs where
they lie, and the hashes that are new become a run of their own. Runs stand in levels. When
a level is full, its runs are merged into one of the next level, so the number of runs grows
with the logarithm of the number of batches.

Lines are compared by 128 bits of their hashes. A line that a third of all documents share
is one row for each task before it is shuffled, and its copies are then spread by document.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import let, stored, stored_by

HASH = ("high", "low")
WHITE_SPACE = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_ID = -(1 << 63)


@dataclass
class LineRuns:
    """Hashes of all lines seen so far; ``fan_out`` runs of a level are merged into one."""

    fan_out: int = 4
    levels: list[list[DataFrame]] = field(default_factory=list)

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """The rows of ``hashes`` that no run holds."""
        return reduce(lambda rest, run: rest.join(run, [*HASH], "left_anti"),
                      (run for level in self.levels for run in level), hashes)

    def add(self, hashes: DataFrame) -> None:
        """Take in hashes that no run holds yet, each once."""
        run, depth = stored_by(hashes.select(*HASH), *HASH, ordered=True), 0
        while True:
            if depth == len(self.levels):
                self.levels.append([])
            self.levels[depth].append(run)
            if len(self.levels[depth]) < self.fan_out:
                return
            run = stored_by(reduce(DataFrame.unionAll, self.levels[depth]), *HASH, ordered=True)
            self.levels[depth], depth = [], depth + 1


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(bare) == F.char_length(bare)  # ASCII only, where lower() changes A-Z alone
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))


def _documents(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumns(
        {"owner": F.coalesce("doc_id", F.lit(NO_ID)), "digest": F.xxhash64("text")})


def line_hashes(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``owner``, ``digest``, ``at`` (from 0) and the hash of each line long enough to compare."""
    lines = docs.select("owner", "digest", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = lines.select("owner", "digest", "at", line_key(F.col("line")).alias("key"))
    return keys.filter(F.char_length("key") >= least_chars).select(
        "owner", "digest", "at", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def seen_before(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Those of ``lines`` that ``runs`` or a smaller owner among them holds; adds the others to ``runs``."""
    new = stored(runs.unseen(lines.groupBy(*HASH).agg(F.min("owner").alias("owner"))))
    runs.add(new)
    return lines.join(new, [*HASH, "owner"], "left_anti")


def _without(lines: Column, gone: Column) -> Column:
    """The stretches of ``lines`` between the positions ``gone``, which ascend."""
    bounds = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    return let(bounds, lambda b: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(b) - 1),
        lambda i: F.slice(lines, F.get(b, i - 1) + 2, F.get(b, i) - F.get(b, i - 1) - 1))))


def remove_repeated_lines(docs: DataFrame, runs: LineRuns | None = None, batches: int = 6,
                          least_chars: int = 10) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the text that remains.

    A line goes if the document with the smallest id that has it is another one, or if
    ``runs`` already holds it. Lines are equal if they are without white space at the
    ends and with A-Z in lower case; those below ``least_chars`` characters always stay.
    ``docs`` is taken in ``batches`` of ascending ids, each added to ``runs``; pass the same
    ``runs`` with every delivery of new documents to clean it against all earlier ones.

    One row for each row of ``docs``. A null or empty text is one empty line. Rows that share
    an id are parts of one document and keep the lines they share; rows without an id count as
    one document that comes before all others. Other columns are ignored.
    """
    runs = LineRuns() if runs is None else runs
    docs = _documents(docs)
    lines = stored(line_hashes(docs, least_chars))
    shares = [i / batches for i in range(1, batches)]
    limits = sorted(set(lines.agg(F.percentile_approx("owner", shares, 10_000)).head()[0] or [])) if shares else []
    dropped = []
    for low, high in zip([None, *limits], [*limits, None]):
        batch = lines if low is None else lines.filter(F.col("owner") > low)
        dropped.append(stored(seen_before(batch if high is None else batch.filter(F.col("owner") <= high), runs)))
    gone = reduce(DataFrame.unionAll, dropped).groupBy("owner", "digest").agg(
        F.sort_array(F.collect_set("at")).alias("gone"))
    kept = let(F.split("text", "\n"), lambda all_lines: F.array_join(_without(all_lines, F.col("gone")), "\n"))
    return docs.join(gone, ["owner", "digest"], "left").select(
        "doc_id", (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept"))
