"""Encoding texts with a SentencePiece model of the merge (BPE) type, and decoding them.

A text starts as single characters. An agenda holds every adjacent pair whose union is
a piece, the best score first and the leftmost among equals; taking a pair merges it and
enters the pairs that the new symbol forms with its neighbours. Characters without a
piece fall back to their bytes. No piece holds a word start after other characters, so
words are encoded on their own and remembered.

In every Arrow batch the sentencepiece library encodes the new words too. The agenda's ids
hold, and each document tells how many of its words the library encodes otherwise.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from arrears.llm.corpus import ship_package, texts_of

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED = 1_000_000  # strings at most, beside those of one batch; about 200 bytes each
SHORT = 48  # characters of strings that are merged together
UNKNOWN = 1 << 20  # above all symbols; the last below it stands for other characters
NEVER = 1 << 62
BATCH = 512  # texts
ENCODED = "doc_id long, n_tokens long, ids binary, decoded string, n_differing long"


class PieceEncoder:
    """Pieces, scores and byte fallbacks of a model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        self.library = m = SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(m.vocab_size())
                  if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.ids = {m.id_to_piece(i): i for i in normal}
        self.costs = {m.id_to_piece(i): -m.get_score(i) for i in normal}
        self.by_byte = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.by_words = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.known: dict[str, array] = {}
        self.differing: set[str] = set()  # strings that the library encodes otherwise
        # For many short strings at once: symbols are pieces and single characters, and
        # each union of two symbols that is a piece has an entry.
        symbols = {p: i for i, p in enumerate(dict.fromkeys([*self.ids, *(c for p in self.ids for c in p)]))}
        self.characters = {ord(p): i for p, i in symbols.items() if len(p) == 1}
        self.symbol_ids = np.array([self.ids.get(p, -1) for p in symbols])
        unions = sorted((symbols[a] * UNKNOWN + symbols[b], self.costs[p], symbols[p]) for p in self.ids
                        for i in range(1, len(p)) if (a := p[:i]) in symbols and (b := p[i:]) in symbols)
        keys, costs, self.union = (np.array(x) for x in zip(*unions))
        self.pairs = keys.astype(np.int64)
        self.priority = np.unique(costs, return_inverse=True)[1].astype(np.int64) << 32

    def merge(self, text: str) -> list[int]:
        """Ids of a normalised string, by the agenda of adjacent pairs."""
        size, cost = len(text), self.costs.get
        end = list(range(1, size + 1))  # of the symbol that starts here; 0: none does
        before = list(range(-1, size - 1))  # start of the symbol before
        agenda = [(c, i, i + 2) for i in range(size - 1) if (c := cost(text[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, stop = heappop(agenda)
            right = end[left]
            if not right or right >= size or end[right] != stop:
                continue  # one of the two has been merged since
            end[left], end[right] = stop, 0
            if stop < size:
                before[stop] = left
                if (c := cost(text[left:end[stop]])) is not None:
                    heappush(agenda, (c, left, end[stop]))
            first = before[left]
            if first >= 0 and (c := cost(text[first:stop])) is not None:
                heappush(agenda, (c, first, stop))
        ids, at = [], 0
        while at < size:
            symbol = text[at:end[at]]
            found = self.ids.get(symbol)
            ids += [self.by_byte[b] for b in symbol.encode()] if found is None else [found]
            at = end[at]
        return ids

    def _priorities(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agenda entries of adjacent symbols (NEVER where the union is no piece), and unions."""
        key = left * UNKNOWN + right
        at = np.searchsorted(self.pairs, key).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.priority[at], NEVER), self.union[at]

    def merge_many(self, texts: list[str]) -> list[list[int]]:
        """``merge`` for many short strings: each round takes the first entry of every agenda."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        different, place = np.unique(codes, return_inverse=True)
        symbols = np.array([self.characters.get(c, UNKNOWN - 1) for c in different.tolist()], np.int64)[place]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        owner, spot = np.repeat(np.arange(len(texts)), sizes), np.arange(len(codes))
        entry, union = self._priorities(symbols, np.append(symbols[1:], UNKNOWN - 1))
        entry[np.cumsum(sizes) - 1] = NEVER  # no pair reaches into the next string
        done: list[tuple[np.ndarray, ...]] = []
        while len(owner):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            ranked = np.where(entry == NEVER, NEVER, entry + np.arange(len(entry)))  # equals: the leftmost
            best = np.minimum.reduceat(ranked, starts)
            over = np.repeat(best == NEVER, np.diff(starts, append=len(owner)))
            left = best[best != NEVER] & 0xFFFFFFFF
            symbols[left] = union[left]
            last = np.append(owner[1:] != owner[:-1], True)[left + 1]
            follower = np.where(last, UNKNOWN - 1, symbols[np.minimum(left + 2, len(symbols) - 1)])
            entry[left], union[left] = self._priorities(symbols[left], follower)
            entry[left[last]] = NEVER
            led = left[(left > 0) & (owner[left - 1] == owner[left])]
            entry[led - 1], union[led - 1] = self._priorities(symbols[led - 1], symbols[led])
            if over.any():
                done.append((spot[over], symbols[over], owner[over]))
            over[left + 1] = True
            symbols, owner, spot, entry, union = (x[~over] for x in (symbols, owner, spot, entry, union))
        spot, symbols, owner = map(np.concatenate, zip(*done))
        order = np.argsort(spot)
        ids = np.where(symbols == UNKNOWN - 1, -1, self.symbol_ids[symbols.clip(max=len(self.symbol_ids) - 1)])[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(texts))).tolist()
        flat = ids.tolist()
        found = [flat[low:high] for low, high in zip([0, *ends], ends)]
        unknown = np.flatnonzero(ids < 0)  # single characters, to spell in bytes
        spelt = {i: [self.by_byte[b] for b in chr(c).encode()]
                 for i, c in zip(unknown.tolist(), codes[np.sort(spot)[unknown]].tolist())}
        for word in np.unique(np.searchsorted(ends, unknown, side="right")).tolist():
            low = ends[word - 1] if word else 0
            found[word] = [x for i, one in enumerate(found[word], low) for x in spelt.get(i, [one])]
        return found

    def encode(self, texts: list[str]) -> tuple[list[array], list[int]]:
        """Ids of whole texts, with begin and end marks, and how many strings of each the library encodes otherwise."""
        normal = self.library.normalize(texts)
        parts = [WORD.findall(t) if self.by_words else [t] for t in normal]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted({p for words in parts for p in words if p not in self.known}, key=len)
        short = bisect_right(new, SHORT, key=len)
        merged = (self.merge_many(new[:short]) if short else []) + [self.merge(p) for p in new[short:]]
        # The library puts a word start before each string itself, but not before none.
        expected = self.library.encode([p[1:].replace(SPACE, " ") for p in new], num_threads=1)
        for part, own, ids in zip(new, merged, expected):
            self.known[part] = array("I", own)
            if own != ids and part != SPACE:
                self.differing.add(part)
        encoded, known = [], self.known
        for words in parts:
            ids = array("I", [self.library.bos_id()])
            for word in words:
                ids += known[word]
            ids.append(self.library.eos_id())
            encoded.append(ids)
        return encoded, [sum(w in self.differing for w in words) if self.differing else 0 for words in parts]


@lru_cache(1)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids``, ``decoded`` and ``n_differing`` of every whole text.

    ``ids`` has begin and end marks and holds little-endian unsigned 32-bit integers;
    ``decoded`` is the library's decoding of them. ``n_differing`` counts the words (0, unless
    something is wrong) that the library encodes otherwise. A null text counts as empty; repeated
    rows each give a row; other columns are ignored. The model file is sent to the
    executors.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for whole in batches:
            for low in range(0, whole.num_rows, BATCH):
                batch = whole.slice(low, BATCH)
                ids, differing = encoder.encode(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.array(encoder.library.decode([x.tolist() for x in ids], num_threads=1), pa.string()),
                     pa.array(differing, pa.int64())], names=["doc_id", "n_tokens", "ids", "decoded", "n_differing"])

    return texts_of(docs).mapInArrow(encoded, ENCODED)
