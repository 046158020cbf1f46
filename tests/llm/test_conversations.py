"""Conversation repair against a plain search over all edits; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from arrears.llm.conversations import conversation_digests, repair_conversations
from arrears.llm.turn_alignment import best_edits

SPACES = " \t\n\v\f\r"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
LONG = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, tuple]:
    """Cost, letters and roles for turns of (initial, truncated, must go), by trying every edit."""
    @lru_cache(None)
    def rest(i: int, state: str, inserted: int) -> tuple:
        options = []
        if i == len(turns):
            if state in ("", "a"):
                options.append((0, "", ()))
        else:
            initial, late, gone = turns[i]
            cost, letters, kept = rest(i + 1, state, 0)
            options.append((cost + 3, "D" + letters, kept))
            for role, after in NEXT[state].items():
                if not gone and (role == initial or role != "s"):
                    cost, letters, kept = rest(i + 1, after, 0)
                    own = role == initial
                    options.append((cost + late + 2 * (not own), "RK"[own] + letters, ((role, i if own else -1 - i), *kept)))
        if inserted < 3:
            for role, after in NEXT[state].items():
                if role != "s":
                    cost, letters, kept = rest(i, after, inserted + 1)
                    options.append((cost + 2, "I" + letters, ((role, None), *kept)))
        return min(options, key=lambda o: o[:2]) if options else (1 << 30, "", ())
    return rest(0, "", 0)


def repaired(rows: list[tuple]) -> tuple:
    """The expected row of one conversation with rows (turn, role, text), in order."""
    seen, turns, counts, initials = set(), [], [0, 0, 0], [r[:1] for _, r, _ in rows]
    for _, role, text in rows:
        bare = text.strip(SPACES)
        faults = (not bare, (role, text) in seen, bool(bare) and bare[-1] not in ".!?")
        seen.add((role, text))
        if any(faults):
            counts[faults.index(True)] += 1
        turns.append((role[:1], faults == (False, False, True), faults[0] or faults[1]))
    cost, audit, kept = cheapest(turns)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    lines = [f"{LONG[role]}:" if i is None else f"{rows[i][1]}:{rows[i][2]}" if i >= 0 else f"{LONG[role]}:{rows[-1 - i][2]}"
             for role, i in kept]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def found(turns) -> dict:
    result = repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(result.turns).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in result.summary.collect()}


@pytest.mark.parametrize("seed", range(4))
def test_edits_of_pieces(seed):
    draw = random.Random(seed)
    for _ in range(150):
        turns = "".join(draw.choice("suaxSUAX" if draw.random() < 0.4 else "ua") for _ in range(draw.randrange(1, 9)))
        cost, letters, _ = cheapest([(t.lower(), t.isupper(), False) for t in turns])
        tails = {0: "", 1: "II", 2: "I", 3: ""}
        assert min((c + 2 * len(tails[end]), own + tails[end]) for end, (c, own, _) in best_edits(turns, 0).items()) == (cost, letters)


def random_turns(draw: random.Random, count: int) -> list[tuple]:
    rows, turn = [], 0
    for i in range(count):
        turn += draw.choice([1, 1, 1, 1, 2, 3])
        role = draw.choice(["user", "assistant"]) if draw.random() < 0.2 else ["user", "assistant"][i % 2]
        role = draw.choice(["system", "tool", "", "User"]) if draw.random() < 0.05 else role
        text = draw.choice(["Yes.", "", " \n", "no", "cut off,"]) if draw.random() < 0.3 else f"Made-up sentence {i}."
        rows.append((turn, role, text))
    return rows


def test_random_conversations(spark):
    draw = random.Random(4)
    conversations = {i: random_turns(draw, draw.randrange(1, 12)) for i in range(150)}
    conversations[1000] = random_turns(draw, 700)  # most of all turns, over all partitions
    rows = [(i, *turn) for i, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    result = found(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert result == {i: repaired(turns) for i, turns in conversations.items()}


def test_odd_turns(spark):
    rows = [(1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "user", "Hi."), (1, 4, "assistant", "Yes!"),
            (2, None, "system", "Rules."), (2, 0, "user", "Why?"), (3, None, None, None), (None, 5, "assistant", "A."), (4, 2, "user", "\t")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, place string, step int")
    expected = {1: rows[:5], 2: rows[5:7], 3: [(3, None, "", "")], None: rows[8:9], 4: rows[9:]}
    assert found(docs) == {i: repaired([r[1:] for r in own]) for i, own in expected.items()}
    assert found(docs.filter(F.lit(False))) == {}
