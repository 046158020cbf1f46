"""Personal data in texts: patterns, and a skip-chain random field around them.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. They miss
what is written differently the second time: a phone number without its country code, a
card with a typing error. So every token with a digit or an at sign becomes a node that
is labelled with one of the kinds or none; a number written in groups is one node.
Neighbouring nodes share a potential, and so
do distant ones that repeat each other's digits or name; loopy message passing then makes
a document's labels agree.

Potentials are trained piecewise: each is the smoothed logarithm of how often tokens of a
shape, neighbours and repetitions carry labels, where the patterns give the labels. These
counts come from the whole corpus; their number is fixed by the shapes and labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import ship_package, texts_of

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of other tokens

SIGNAL = re.compile("[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts a match only at its first digit, which keeps long ones linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
EDGES = ".,;:!?()[]{}\"'#$%&*"
GROUP = re.compile(r"\+?[0-9][0-9().-]*")
BETWEEN = re.compile(r"\)?\x20{1,2}(?:[.-]\x20)?\(?")  # groups of one number
WHOLE_NUMBER, LONGEST_PHONE, LONGEST_NUMBER = 10, 15, 19  # digits

Span = tuple[int, int, int]  # kind, start, end

COUNTS = "part string, a int, b int, n long"
FOUND = "doc_id long, spans array<struct<kind:int,start:int,end:int,named:boolean>>"


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def named_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; matches of one kind don't overlap."""
    spans, floor = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            floor = match.end()
            spans.append((0, start, floor))
        at = text.find("@", max(at + 1, floor))
    for m in IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


@dataclass
class Field:
    """Nodes of one or several documents, and the links that share potentials."""

    spans: list[tuple[int, int, int]]  # document, start, end
    shapes: list[int]
    labels: list[int]  # by the patterns
    telling: list[bool]  # long enough to point to someone
    numbers: list[bool]  # of 7 digits or more
    near: list[tuple[int, int]]
    again: list[tuple[int, int]]


SHAPES = 10 * 2 * 2 * 3 * 2 * 2


def shape_of(token: str, digits: int) -> int:
    """A small number for what a token looks like."""
    features = ((min(digits, 19) // 2, 10), ("@" in token, 2), (token.startswith("+"), 2), (min(token.count("."), 2), 3),
                ("-" in token, 2), (any(c.isalpha() for c in token), 2))
    shape = 0
    for value, size in features:
        shape = shape * size + int(value)
    return shape


@dataclass
class Token:
    """Part of a text without its edges; ``owner`` is the named span that it touches."""

    start: int
    end: int
    digits: str
    owner: Span | None
    beside: bool  # follows the token before it directly
    joins: bool = False  # may go on with the number before it


def tokens_of(text: str, named: list[Span]) -> Iterator[Token]:
    """Tokens with a digit or an at sign."""
    owners = sorted((start, end, kind) for kind, start, end in named)
    following, end_before, last = 0, None, None
    for m in TOKEN.finditer(text):
        token = m[0].strip(EDGES)
        if not token:
            continue
        start = m.start() + m[0].index(token)
        end = start + len(token)
        while following < len(owners) and owners[following][1] <= start:
            following += 1
        inside = following < len(owners) and owners[following][0] < end
        one = Token(start, end, NOT_DIGITS.sub("", token), owners[following] if inside else None,
                    end_before is not None and m.start() - end_before <= 1)
        group = GROUP.fullmatch(token) is not None and token.count(".") < 3
        one.joins = (group and last is not None and one.owner == last.owner and token[0] != "+"
                     and BETWEEN.fullmatch(text, last.end, start) is not None)
        end_before, last = m.end(), one if group else None
        yield one


def numbers_of(run: list[Token], known: dict[str, str]) -> Iterator[list[Token]]:
    """The groups of a run of digits, number by number.

    A number ends where the run repeats one of ``known``, by its last digits, or where a
    group is long enough to stand alone. Of what is left, groups with more digits than
    any number has stay single.
    """
    def rest(groups: list[Token]) -> Iterator[list[Token]]:
        if groups and sum(len(t.digits) for t in groups) <= LONGEST_NUMBER:
            yield groups
        else:
            yield from ([t] for t in groups)

    if run[0].owner:
        yield run
        return
    open_groups: list[Token] = []
    for token in run:
        if len(token.digits) >= WHOLE_NUMBER:
            yield from rest(open_groups)
            yield [token]
            open_groups = []
            continue
        open_groups.append(token)
        tail = "".join(t.digits for t in open_groups[-7:])
        earlier = known.get(tail[-7:]) if len(tail) >= 7 else None
        if earlier or len(token.digits) >= 7:
            first, digits = len(open_groups) - 1, token.digits
            while first > 0:
                more = open_groups[first - 1].digits + digits
                if len(more) > LONGEST_PHONE and not (earlier or "").endswith(more):
                    break
                if earlier and len(digits) >= 7 and len(earlier) > 7 and not earlier.endswith(more):
                    break
                first, digits = first - 1, more
            yield from rest(open_groups[:first])
            yield open_groups[first:]
            open_groups = []
    yield from rest(open_groups)


def grow_field(field: Field, document: int, text: str, named: list[Span]) -> None:
    """Add a document's tokens and numbers; each repetition is linked to the one before it only."""
    last: dict[str, int] = {}
    known: dict[str, str] = {}  # numbers by their last digits

    def add(groups: list[Token]) -> None:
        start, end, node = groups[0].start, groups[-1].end, len(field.spans)
        if text[start - 1:start] == "(" and ")" in text[start:end]:
            start -= 1
        token, digits = text[start:end], "".join(t.digits for t in groups)
        field.spans.append((document, start, end))
        field.shapes.append(shape_of(token, len(digits)))
        field.labels.append(groups[0].owner[2] if groups[0].owner else NONE)
        if groups[0].beside:
            field.near.append((node - 1, node))
        key = digits[-7:] if len(digits) >= 7 else token.partition("@")[0].lower()
        field.telling.append(len(key) >= 5)
        field.numbers.append(len(digits) >= 7)
        if field.telling[-1]:
            if key in last:
                field.again.append((last[key], node))
            last[key] = node
        if len(digits) >= 7:
            known[key] = max(known.get(key, ""), digits, key=len)

    run: list[Token] = []
    for token in tokens_of(text, named):
        if run and not token.joins:
            for groups in numbers_of(run, known):
                add(groups)
            run = []
        run.append(token)
    if run:
        for groups in numbers_of(run, known):
            add(groups)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[Span]], Field]]:
    for whole in batches:
        for low in range(0, whole.num_rows, 1024):
            batch = whole.slice(low, 1024)
            named, field = [], Field([], [], [], [], [], [], [])
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                named.append(named_spans(text) if SIGNAL.search(text) else [])
                if SIGNAL.search(text):
                    grow_field(field, i, text, named[-1])
            yield batch, named, field


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for _, _, field in _marked(batches):
        # A number that repeats a named one was missed by the patterns; it doesn't speak for "none".
        missed = {b for a, b in field.again if field.labels[a] != NONE == field.labels[b] and field.numbers[b]}
        counts.update(("shape", s, label) for i, (s, label) in enumerate(zip(field.shapes, field.labels)) if i not in missed)
        for part in ("near", "again"):
            counts.update((part, field.labels[a], field.labels[b]) for a, b in getattr(field, part) if not {a, b} & missed)
    rows = [(*key, n) for key, n in counts.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int32(), pa.int64()))],
                                         names=["part", "a", "b", "n"])


def potentials(counts: list[tuple[str, int, int, int]]) -> dict[str, np.ndarray]:
    """Log-potentials of shapes, neighbours and repetitions from how often labels meet."""
    tables = {"shape": np.zeros((SHAPES, NONE + 1)), "near": np.zeros((NONE + 1, NONE + 1)), "again": np.zeros((NONE + 1, NONE + 1))}
    for part, a, b, n in counts:
        tables[part][a, b] += n
    prior = tables["shape"].sum(0) + 1
    smoothed = tables["shape"] + prior / prior.sum()
    result = {"shape": np.log(smoothed / smoothed.sum(1, keepdims=True))}
    for part in ("near", "again"):
        both = tables[part] + tables[part].T + 0.5
        both /= both.sum()
        result[part] = np.log(both / np.outer(both.sum(0), both.sum(0)))
    return result


def label_beliefs(field: Field, tables: dict[str, np.ndarray], rounds: int = 10) -> np.ndarray:
    """Each node's label probabilities by loopy message passing over both kinds of links."""
    labels = np.array(field.labels)
    alone = tables["shape"][field.shapes].copy()
    alone[labels != NONE] = -20.0
    alone[labels != NONE, labels[labels != NONE]] = 0.0  # what the patterns found stays
    links = np.array(field.near + field.again, int).reshape(-1, 2)
    table = np.stack([tables["near"], tables["again"]])[np.repeat([0, 1], [len(field.near), len(field.again)])]
    source, target = links.T.ravel(), links[:, ::-1].T.ravel()
    table, back = np.concatenate([table, table]), np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), NONE + 1))
    for _ in range(rounds):
        total = alone.copy()
        np.add.at(total, target, messages)
        sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + table, axis=1)
        messages = 0.5 * messages + 0.5 * (sent - sent.max(1, keepdims=True, initial=-np.inf))
    np.add.at(alone, target, messages)
    beliefs = np.exp(alone - alone.max(1, keepdims=True))
    return beliefs / beliefs.sum(1, keepdims=True)


def find_personal_data(docs: DataFrame, least_belief: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` of each whole text, in order of kind and start.

    A span has its ``kind`` (a position in ``KINDS``), ``start`` and ``end`` (code points,
    end exclusive) and ``named``: whether a pattern found it. The field adds tokens and
    grouped numbers of 5 characters or more that no pattern touches and whose label has
    ``least_belief``. A null text counts as empty;
    repeated rows each give a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = texts_of(docs)
    # At most one row for each shape or label and label, a fixed number.
    counted = texts.mapInArrow(_count, COUNTS).groupBy("part", "a", "b").agg(F.sum("n").alias("n")).collect()
    tables = potentials([tuple(row) for row in counted])
    spans_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("named", pa.bool_())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, named, field in _marked(batches):
            spans = [[(*s, True) for s in one] for one in named]
            if field.spans:
                beliefs = label_beliefs(field, tables)
                for node in np.flatnonzero((np.array(field.labels) == NONE) & field.telling & (beliefs[:, :NONE].max(1) >= least_belief)):
                    document, start, end = field.spans[node]
                    spans[document].append((int(beliefs[node, :NONE].argmax()), start, end, False))
            rows = [[dict(zip(("kind", "start", "end", "named"), s)) for s in sorted(one)] for one in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, spans_type)], names=["doc_id", "spans"])

    return texts.mapInArrow(found, FOUND)
