"""The cheapest edits that give a row of turns the roles ``(s?(ua)+)?``.

Turns are aligned, by Wagner and Fischer's table, to each target that the grammar allows
and whose length is not already too costly. The best cost so far bounds the table to a band
around its diagonal, as Ukkonen showed. Among equally cheap edits those whose letters come
first in the alphabet win.

A long conversation is cut into pieces. A piece is aligned once for each state of the
grammar that its predecessors can leave, and the pieces are then chained.
"""

from __future__ import annotations

from functools import lru_cache

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 40
# States of the grammar: nothing yet, after the system turn, after a user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
TO_FINISH = {EMPTY: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}


def targets(state: int, length: int) -> list[tuple[str, int]]:
    """Role initials of ``length`` turns that may follow ``state``, and the state they leave."""
    if not length:
        return [("", state)]
    turns = ("au" if state == USER else "ua") * (length // 2 + 1)
    found = [(turns[:length], USER if turns[length - 1] == "u" else ASSISTANT)]
    if state == EMPTY:
        found.append(("s" + turns[:length - 1], SYSTEM if length == 1 else USER if turns[length - 2] == "u" else ASSISTANT))
    return found


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Least cost, up to ``limit``, and edits of ``turns`` into ``target``; the last one takes a turn.

    ``turns`` are role initials, truncated turns as capitals.
    """
    size, length = len(turns), len(target)
    rest = [[NEVER] * (length + 2) for _ in range(size + 1)]  # cost from here on
    rest[size][length] = 0

    def steps(i: int, j: int) -> list[tuple[str, int, int, int]]:
        """Letter, cost and next place of each edit, in the order of the letters."""
        found = [("D", DELETE, i + 1, j)]
        if j < length:
            late = TRUNCATED if turns[i].isupper() else 0
            if target[j] != "s":
                found.append(("I", INSERT, i, j + 1))
            if turns[i].lower() == target[j]:
                found.append(("K", late, i + 1, j + 1))
            elif target[j] != "s":
                found.append(("R", REROLE + late, i + 1, j + 1))
        return found

    for i in range(size - 1, -1, -1):
        for j in range(min(length, i + limit // INSERT), max(0, i - limit // DELETE) - 1, -1):
            rest[i][j] = min(cost + rest[x][y] for _, cost, x, y in steps(i, j))
    if rest[0][0] > limit:
        return None
    i = j = 0
    letters = ""
    while i < size:
        letter, _, i, j = next(s for s in steps(i, j) if s[1] + rest[s[2]][s[3]] == rest[i][j])
        letters += letter
    return rest[0][0], letters


@lru_cache(1 << 16)
def best_edits(turns: str, state: int) -> dict[int, tuple[int, str, str]]:
    """For each state that ``turns`` can leave: least cost, edits and resulting roles."""
    size, best = len(turns), {}
    longest = (DELETE * size + INSERT) // INSERT + size
    for length in sorted(range(longest + 1), key=lambda x: abs(x - size)):  # good costs come early
        for target, end in targets(state, length):
            limit = best[end][0] if end in best else DELETE * size + INSERT
            if max(INSERT * (length - size), DELETE * (size - length)) <= limit:
                found = align(turns, target, limit)
                if found:
                    best[end] = min(best.get(end, (NEVER, "", "")), (*found, target))
    return best


# What has been chosen up to a state: cost, place among the other states' edits in
# alphabetical order, and the chain of pieces. No edits of the same turns are the beginning
# of others, as each piece ends with a turn; so the first piece that differs decides.
Paths = dict[int, tuple[int, int, tuple]]


def start(state: int) -> Paths:
    return {state: (0, 0, ())}


def extend(paths: Paths, ways: dict[int, dict[int, tuple]]) -> Paths:
    """Add a piece; ``ways`` has by first and last state its cost, sort key and what to remember."""
    best: dict[int, tuple] = {}
    for state, (cost, rank, chain) in paths.items():
        for end, (more, key, item) in ways[state].items():
            option = (cost + more, rank, key, (chain, item))
            if end not in best or option[:3] < best[end][:3]:
                best[end] = option
    order = sorted(best, key=lambda end: best[end][1:3])
    return {end: (best[end][0], order.index(end), best[end][3]) for end in best}


def unchained(chain: tuple) -> list:
    """The remembered items of a chain, first to last."""
    items = []
    while chain:
        chain, item = chain
        items.append(item)
    return items[::-1]
