"""Benchmark passages in training documents, found with a generalised suffix automaton.

The automaton accepts every word sequence of every benchmark item.  A
document's words run through it once; the state keeps the longest sequence
that ends at the current word and stands in some item.  Where its length
reaches the window, the window's words are hit, and so are the words of an
item that is shorter than a window and stands there in full.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Words of benchmark text in one automaton; a larger benchmark is searched block by block.
BLOCK_WORDS = 1_000_000

#: A-Z become a-z, and every ASCII sign but letters and digits becomes a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(value: str | None) -> list[bytes]:
    return (value or "").encode().translate(_FOLD).split()


class PassageFinder:
    """A suffix automaton over the words of many items."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = array("i", [-1]), array("i", [0])
        texts = [(item, words) for item, value in items if (words := words_of(value))]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: For each state, the items whose windows end there, by the length that must match.
        self.items: dict[int, dict[int, set[str]]] = {}
        for item, words in texts:
            state, need = 0, min(window, len(words))
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= need:
                    at = state
                    while self.length[self.link[at]] >= need:
                        at = self.link[at]
                    self.items.setdefault(at, {}).setdefault(need, set()).add(item)
        shortest = min((min(window, len(words)) for _, words in texts), default=window)
        self.runs = re.compile(b"\x01{%d,}" % shortest)
        #: The nearest state with items among a state and those it links to, or -1.
        self.nearest = array("i", [-1]) * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.items else self.nearest[self.link[state]]

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, origin: int, word: bytes, target: int) -> int:
        """The state for the strings of ``target`` that are no longer than those from ``origin``."""
        if self.length[target] == self.length[origin] + 1:
            return target
        copy = self._state(self.length[origin] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while origin >= 0 and self.next[origin].get(word) == target:
            self.next[origin][word] = copy
            origin = self.link[origin]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words, which may overlap, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        # No match goes past a word that no item has, so only long enough runs of known words are followed.
        for run in self.runs.finditer(bytes(map(self.next[0].__contains__, words))):
            self._follow(words, run.start(), run.end(), spans, found)
        return spans, found

    def _follow(self, words: list[bytes], start: int, end: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        moves, nearest = self.next, self.nearest
        state = length = 0
        for i in range(start, end):
            word = words[i]
            if word in moves[state]:
                length += 1
            else:
                while word not in moves[state]:
                    state = self.link[state]
                length = self.length[state] + 1
            state = moves[state][word]
            at = nearest[state]
            while at > 0:
                for need, items in self.items[at].items():
                    if length >= need:
                        found |= items
                        spans.append((i + 1 - need, i + 1))
                at = nearest[self.link[at]]


def hit_mask(spans: list[tuple[int, int]], n_words: int) -> np.ndarray:
    edges = np.zeros(n_words + 1, dtype=np.int32)
    for start, end in spans:
        edges[start] += 1
        edges[end] -= 1
    return np.cumsum(edges)[:-1] > 0


def _item_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for item, value in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        block.append((item or "", value))
        size += len(words_of(value))
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


HITS = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``documents`` with the struct ``benchmark_hits``: ``n_words``, ``spans`` and ``items``.

    ``spans`` are the maximal runs of words inside windows of benchmark items
    and ``items`` the sorted ids of these items.  Null and empty texts have no
    words, an item without words is never found, and a null item id counts as
    an empty one.  An existing column of the same name is replaced.
    """
    spark = documents.sparkSession
    finders = [
        spark.sparkContext.broadcast(PassageFinder(block, window))
        for block in _item_blocks(benchmark, item_column, item_text_column)
    ]

    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string())),
            ]
        )
        for column in texts:
            out = []
            for value in column.to_pylist():
                words = words_of(value)
                spans, items = [], set()
                for finder in finders:
                    more, found = finder.value.find(words)
                    spans += more
                    items |= found
                runs = []
                if spans:
                    runs = np.flatnonzero(np.diff(hit_mask(spans, len(words)), prepend=False, append=False)).reshape(-1, 2)
                out.append((len(words), [{"start": a, "end": b} for a, b in map(list, runs)], sorted(items)))
            yield pa.array([dict(zip(("n_words", "spans", "items"), x, strict=True)) for x in out], kind)

    run = F.arrow_udf(search, HITS).asNondeterministic()
    return documents.withColumn("benchmark_hits", run(F.col(text_column).cast("string")))


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def cut_hits(text_column: str, spans_column: str) -> Column:
    """The text without the words of the given spans and the signs between them."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out = []
            for text, runs in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                if runs:
                    words = [m.span() for m in _WORD.finditer(text)]
                    kept, at = [], 0
                    for run in runs:
                        kept.append(text[at : words[run["start"]][0]])
                        at = words[run["end"] - 1][1]
                    text = "".join([*kept, text[at:]])
                out.append(text)
            yield pa.array(out, pa.string())

    return F.arrow_udf(cut, "string")(text_column, spans_column)
