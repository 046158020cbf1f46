"""Repairing conversations whose turns are missing, doubled, empty or out of turn.

All turns are sorted by conversation over the whole cluster. What lies of a conversation in
one partition is aligned where it lies, for every state in which the part before may end,
and only costs travel to choose among them. So a conversation with a large share of all
turns is spread over many tasks. Texts are left out until the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arrears.llm import turn_alignment as alignment
from arrears.llm.corpus import ship_package, stored

NONE = -(1 << 63)  # in place of a null id or turn; sorts first
WHITE_SPACE = " \t\n\v\f\r"
PIECE = 8  # turns aligned at once
TURN = ("conversation", "at", "role", "high", "low")
ROLES = {"s": "system", "u": "user", "a": "assistant"}

LONG, INT, STRING = pa.int64(), pa.int32(), pa.string()
WAY = pa.struct({"start": INT, "end": INT, "cost": LONG, "rank": INT, "letters": STRING, "roles": STRING})
PARTS = pa.schema({"conversation": LONG, "part": INT, "first": STRING, "last": STRING, "illegal": LONG, "forced": pa.list_(LONG),
                   "places": pa.list_(LONG), "last_place": LONG, "ways": pa.list_(WAY)})
STEP = pa.struct({"part": INT, "start": INT, "end": INT, "tail": STRING})
CHOSEN = pa.schema({"conversation": LONG, "illegal": LONG, "cost": LONG, "steps": pa.list_(STEP)})
EDITS = pa.schema({"conversation": LONG, "place": LONG, "step": INT, "role": STRING, "inserted": pa.bool_()})
SEGMENTS = pa.schema({"conversation": LONG, "part": INT, "audit": STRING})
DIGESTS = pa.schema({"conv_id": LONG, "sha256": STRING})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _in_batches(schema: pa.Schema, rows: Iterator[tuple], size: int = 4096) -> Iterator[pa.RecordBatch]:
    while ready := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*ready), schema.types)], schema=schema)


class _Part:
    """What one partition holds of a conversation."""

    def __init__(self, conversation: int, states: tuple[int, ...]):
        self.conversation = conversation
        self.paths = {s: alignment.start(s) for s in states}
        self.turns, self.first, self.last, self.illegal = "", None, "", 0
        self.forced, self.places, self.last_place = [0], [], 0

    def add(self, place: int, turn: str, forced: bool, copies: int) -> None:
        initial = turn.lower()
        self.illegal += copies - 1 + (self.first is not None and self.last + initial not in ("su", "ua", "au"))
        self.first, self.last, self.last_place = self.first or initial, initial, place
        if not forced:
            self.turns += turn
            self.places.append(place)
            self.forced.append(0)
            if len(self.turns) == PIECE:
                self.align()
        self.forced[-1] += copies - (not forced)

    def align(self) -> None:
        ends = {end for paths in self.paths.values() for end in paths}
        ways = {s: {end: (cost, letters, (letters, roles)) for end, (cost, letters, roles)
                    in alignment.best_edits(self.turns, s).items()} for s in ends}
        self.paths = {s: alignment.extend(paths, ways) for s, paths in self.paths.items()}
        self.turns = ""

    def row(self, part: int) -> tuple:
        if self.turns:
            self.align()
        ways = []
        for state, paths in self.paths.items():
            for end, (cost, rank, chain) in paths.items():
                letters, roles = map("".join, zip(*alignment.unchained(chain))) if chain else ("", "")
                ways.append({"start": state, "end": end, "cost": cost + alignment.DELETE * sum(self.forced),
                             "rank": rank, "letters": letters, "roles": roles})
        return (self.conversation, part, self.first, self.last, self.illegal, self.forced, self.places, self.last_place, ways)


def _align_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts() -> Iterator[tuple]:
        number, part = TaskContext.get().partitionId(), None
        for conversation, place, turn, forced, copies in _rows(batches):
            if part is None or part.conversation != conversation:
                if part:
                    yield part.row(number)
                # Only the first one may have begun in an earlier partition.
                part = _Part(conversation, (alignment.EMPTY,) if part else tuple(alignment.TO_FINISH))
            part.add(place, turn, forced, copies)
        if part:
            yield part.row(number)
    return _in_batches(PARTS, parts(), 256)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest way through all parts of each conversation."""
    def chosen() -> Iterator[tuple]:
        for conversation, parts in _rows(batches):
            paths, illegal, last = alignment.start(alignment.EMPTY), 0, ""
            for part in parts:
                ways: dict[int, dict] = {state: {} for state in paths}
                for w in part["ways"]:
                    if w["start"] in ways:
                        step = {"part": part["part"], "start": w["start"], "end": w["end"], "tail": ""}
                        ways[w["start"]][w["end"]] = (w["cost"], w["rank"], step)
                paths = alignment.extend(paths, ways)
                illegal += part["illegal"] + bool(last and last + part["first"] not in ("su", "ua", "au"))
                last = part["last"]
            cost, _, end = min((cost + alignment.INSERT * len(alignment.TO_FINISH[end]), rank, end)
                               for end, (cost, rank, _) in paths.items())
            steps = alignment.unchained(paths[end][2])
            steps[-1]["tail"] = alignment.TO_FINISH[end]
            yield conversation, illegal, cost, steps
    return _in_batches(CHOSEN, chosen())


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that stay or are new, in order."""
    def edits() -> Iterator[tuple]:
        for conversation, places, last_place, letters, roles, tail in _rows(batches):
            turn = role = 0
            for step, letter in enumerate(letters):
                place = places[turn]
                if letter != "D":
                    yield conversation, place, step, None if letter == "K" else ROLES[roles[role]], letter == "I"
                    role += 1
                turn += letter != "I"
            for step, new in enumerate(tail, len(letters)):
                yield conversation, last_place, step, ROLES[new], True
    return _in_batches(EDITS, edits())


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of all edits of a part; turns that must go do so before anything is inserted."""
    def segments() -> Iterator[tuple]:
        for conversation, part, forced, letters, tail in _rows(batches):
            audit, turns = ["D" * forced[0]], 0
            for letter in letters:
                turns += letter != "I"
                audit.append(letter if letter == "I" else letter + "D" * forced[turns])
            yield conversation, part, "".join(audit) + "I" * len(tail)
    return _in_batches(SEGMENTS, segments())


@dataclass(frozen=True)
class Repaired:
    """What was wrong with each conversation, and the turns it has now."""

    summary: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame  # conv_id, place, step (both give the order), role, text


def _id(column: str = "conversation") -> Column:
    return F.when(F.col(column) != NONE, F.col(column)).alias("conv_id")


def repair_conversations(turns: DataFrame) -> Repaired:
    """Give every conversation the roles ``system? (user assistant)*`` by the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    stand by ``turn`` (nulls first, equal ones by role and a hash of the text). Only the first
    letter of a role counts; null roles and texts are empty, and an empty or other role fits nowhere.

    A turn without visible characters is blank, one whose role and text came before is a
    duplicate, and one that doesn't end with ``.``, ``!`` or ``?`` is truncated; only the first of
    these counts. Blank and duplicate turns are deleted (cost 3 each). Others are kept (K, 0),
    given another role (R, 2) or deleted (D, 3), empty turns are inserted (I, 2), and each truncated
    turn that stays adds 1. ``audit`` has the letters in order; of equally cheap ones the first in the
    alphabet. A conversation of which nothing stays has no rows in ``turns``; null ids are one
    conversation. No rows give no rows.
    """
    spark = turns.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NONE)).alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NONE)).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low"), text.alias("text"),
        (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"))

    different = rows.groupBy(*TURN, "blank", "truncated").agg(F.count("*").alias("copies"))
    first = different.groupBy("conversation", "role", "high", "low").agg(F.min("at").alias("at")).withColumn("new", F.lit(True))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*ROLES), initial).otherwise("x")
    faults = different.join(first, [*TURN], "left").withColumns({
        "again": F.when(F.col("blank"), 0).when(F.col("new"), F.col("copies") - 1).otherwise(F.col("copies")),
        "truncated": ~F.col("blank") & F.col("truncated")})
    forced = F.col("blank") | F.col("new").isNull()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(faults.repartitionByRange(parts, *TURN).sortWithinPartitions(*TURN).withColumns({
        "place": F.monotonically_increasing_id(), "forced": forced,
        "initial": F.when(F.col("truncated"), F.upper(known)).otherwise(known)}))

    aligned = stored(ordered.select("conversation", "place", "initial", "forced", "copies").mapInArrow(_align_parts, from_arrow_schema(PARTS)))
    costs = F.transform("ways", lambda w: F.struct(*(w[c].alias(c) for c in ("start", "end", "cost", "rank"))))
    chosen = stored(
        aligned.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(  # one for each partition at most
            "part", "first", "last", "illegal", costs.alias("ways")))).alias("parts")).mapInArrow(_choose, from_arrow_schema(CHOSEN)))
    step = chosen.select("conversation", F.explode("steps").alias("step")).select("conversation", "step.*")
    way = F.filter("ways", lambda w: (w["start"] == F.col("start")) & (w["end"] == F.col("end")))[0]
    taken = stored(aligned.join(step, ["conversation", "part"]).select(
        "conversation", "part", "forced", "places", "last_place", way["letters"].alias("letters"), way["roles"].alias("roles"), "tail"))

    audits = (taken.select("conversation", "part", "forced", "letters", "tail").mapInArrow(_segments, from_arrow_schema(SEGMENTS))
              .groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("part", "audit"))).alias("audits")))
    number = F.when(F.col("at") != NONE, F.col("at"))
    counts = ordered.groupBy("conversation").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"), F.sum("again").alias("duplicate"),
        F.sum((F.col("truncated") & ~F.col("forced")).cast("long")).alias("truncated"))
    summary = counts.join(chosen, "conversation").join(audits, "conversation").select(
        _id(), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.transform("audits", lambda a: a["audit"]), "").alias("audit"))

    edits = stored(taken.select("conversation", "places", "last_place", "letters", "roles", "tail").mapInArrow(_edits, from_arrow_schema(EDITS)))
    texts = rows.groupBy(*TURN).agg(F.first("text").alias("text"))
    kept = (edits.filter("not inserted").select("place", "step", F.col("role").alias("given"))
            .join(ordered.select("place", *TURN), "place").join(texts, [*TURN])
            .select(_id(), "place", "step", F.coalesce("given", "role").alias("role"), "text"))
    new = edits.filter("inserted").select(_id(), "place", "step", "role", F.lit("").alias("text"))
    return Repaired(summary, kept.unionByName(new))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text``, joined by line feeds.

    Such a digest has to see its turns one after the other; they pass through a task one by
    one, sorted, and are never held together.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            current, digest = None, None
            for conversation, role, text in _rows(batches):
                if digest is None or conversation != current:
                    if digest:
                        yield current, digest.hexdigest()
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if digest:
                yield current, digest.hexdigest()
        return _in_batches(DIGESTS, each())

    ship_package(turns.sparkSession)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "role", "text").mapInArrow(digests, from_arrow_schema(DIGESTS)))
