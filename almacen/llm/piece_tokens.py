"""Encoding to and decoding from SentencePiece ids, with exact merges found by backtracking.

Byte-pair models merge the best-scored adjacent pair until none is left.  The
encoder reaches the same result without replaying all merges of a text.  A
row of pieces is the merged form exactly if every two neighbours are
compatible, that is if merging their joined text gives back the same two.  So
it takes the longest piece at each position, as an Aho-Corasick automaton
finds it, checks it against the piece before, falls back to shorter ones and
then to earlier positions, and marks positions from which no piece goes on so
that none is tried twice.

No piece of a supported model reaches from one word into the next, so words
are encoded one by one and their ids are kept for the next occurrence.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from almacen.llm.word_ids import WordIds, batches_of
from almacen.llm.worker_memory import kept

SPACE = "▁"
#: Parts of words and pairs of pieces that a task remembers, and the longest part among them.
REMEMBERED, REMEMBERED_LENGTH = 100_000, 64


class PieceEncoder:
    """Encodes texts with one byte-pair model of the sentencepiece library."""

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        p = self.processor
        special = [i for i in range(p.vocab_size()) if p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i)]
        plain = set(range(p.vocab_size())) - set(special)
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        runs = max((s for piece, s in self.scores.items() if len(piece) > 1 and not piece.strip(SPACE)), default=-1e9)
        # A run of letters or of other signs, with the spaces before it; numerals such as ² are signs.
        signs = re.escape("".join({c for piece in self.ids for c in piece if c.isalnum() and not c.isalpha()}))
        self.words = re.compile(f"{SPACE}*[^\\W\\d_{signs}]+|{SPACE}*(?:(?!{SPACE})[\\W\\d_{signs}])+|{SPACE}+")
        if not all(self.words.fullmatch(piece) for piece in self.ids) or any(
            piece.startswith(2 * SPACE) or (len(piece) > 1 and score <= runs)
            for piece, score in self.scores.items()
            if piece.strip(SPACE)
        ):
            raise ValueError("the model merges across words, or runs of spaces before words")
        self.automaton = ahocorasick.Automaton()
        whole = {piece for piece in self.ids if self.merged(piece) == [piece]}
        for piece in whole:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        #: The next shorter piece that starts a piece.
        self.shorter = {
            piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in whole), None) for piece in whole
        }
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.whole_words = WordIds(self._encode_words)

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging the best pair again and again, the leftmost of equals first."""
        parts, score = list(text), self.scores.get
        if len(parts) > 4 * REMEMBERED_LENGTH:
            return self._merged_long(parts)
        none = float("-inf")
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > none:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _merged_long(self, parts: list[str]) -> list[str]:
        """The same with a queue of pairs, for runs of many characters."""
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (score := self.scores.get(parts[a] + parts[b])) is not None:
                heapq.heappush(queue, (-score, a, b, parts[a] + parts[b]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, a, b, joined = heapq.heappop(queue)
            if not parts[a] or not parts[b] or after[a] != b or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b], after[a] = joined, "", after[b]
            if after[a] < len(parts):
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [x for x in parts if x]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives back the two."""
        fit = self.compatible.get((left, right))
        if fit is None:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            fit = self.compatible[left, right] = self.merged(left + right) == [left, right]
        return fit

    def backtracked(self, word: str) -> list[str]:
        """The same as :meth:`merged`, in time that hardly depends on the number of merges."""
        longest = {end - back: piece for end, (back, piece) in self.automaton.iter(word)}  # longer ones end later
        failed = bytearray(len(word) + 1)
        pieces: list[str] = []
        position, piece = 0, longest.get(0, word[0])
        while True:
            while piece and (failed[position + len(piece)] or (pieces and not self.fits(pieces[-1], piece))):
                piece = self.shorter.get(piece)
            if piece:
                pieces.append(piece)
                position += len(piece)
                if position == len(word):
                    return pieces
                piece = longest.get(position, word[position])
            else:
                failed[position] = 1
                piece = pieces.pop()
                position -= len(piece)
                piece = self.shorter.get(piece)

    def pieces(self, word: str) -> list[str]:
        """A word with the spaces before it.  Runs of spaces merge last, among themselves."""
        spaces = len(word) - len(word.lstrip(SPACE))
        if spaces == len(word):
            return self.merged(word)
        if spaces < 2:
            return self.backtracked(word)
        found = self.backtracked(word[spaces - 1 :])
        if found[0] == SPACE:
            return self.merged(SPACE * spaces) + found[1:]
        return self.merged(SPACE * (spaces - 1)) + found

    def word_ids(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        packed = array("i", ids).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids as consecutive 32-bit integers."""
        known = self.known.get
        return b"".join([known(w) or self.word_ids(w) for w in self.words.findall(self.processor.normalize(text))])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode(word) for word in words.to_pylist()]
        return np.frombuffer(b"".join(found), dtype=np.int32), np.array([len(x) // 4 for x in found], dtype=np.int64)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's begin."""
        return self.whole_words.encode(texts)


@lru_cache(2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _decoded(processor: SentencePieceProcessor, ids: np.ndarray, bounds: list[int]) -> pa.Array:
    rows = (ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False))
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    text_column: str = "text",
    ids_column: str = "ids",
    end_id: bool = True,
    decoded_column: str | None = None,
) -> DataFrame:
    """``documents`` with the ids of every whole text, as an array of integers.

    A null or empty text has no ids but the end id, which follows every text
    unless ``end_id`` is off.  ``decoded_column`` names a further column for
    the text that the ids decode to, found in the same pass.  Existing columns
    of these names are replaced.  The model file is read once, by the caller's
    process, and sent to the tasks.
    """
    model = _read(model_path)

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(PieceEncoder, model)
        for column in texts:
            # One array has to answer each one given, however the texts are cut up in between.
            found, counts, decoded = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)], [pa.array([], pa.string())]
            for _, part in batches_of(column):
                ids, bounds = encoder.encode_texts(part)
                if end_id:
                    ids, bounds = np.insert(ids, bounds[1:], encoder.processor.eos_id()), bounds + np.arange(len(bounds))
                found.append(ids)
                counts.append(np.diff(bounds))
                if decoded_column:
                    decoded.append(_decoded(encoder.processor, ids, bounds.tolist()))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(found)))
            if decoded_column:
                yield pa.StructArray.from_arrays([lists, pa.concat_arrays(decoded)], ["ids", "text"])
            else:
                yield lists

    # Marked non-deterministic so that several uses of the ids do not encode again.
    kind = "struct<ids: array<int>, text: string>" if decoded_column else "array<int>"
    found = F.arrow_udf(encode, kind).asNondeterministic()(F.col(text_column).cast("string"))
    if not decoded_column:
        return documents.withColumn(ids_column, found)
    both = documents.withColumn("__pieces", found)
    return both.withColumns({ids_column: F.col("__pieces.ids"), decoded_column: F.col("__pieces.text")}).drop("__pieces")


def decode_pieces(
    encoded: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "decoded"
) -> DataFrame:
    """``encoded`` with the text of every array of ids; null gives an empty text."""
    model = _read(model_path)

    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in ids:
            yield _decoded(_processor(model), column.values.to_numpy(), column.offsets.to_pylist())

    run = F.arrow_udf(decode, "string").asNondeterministic()
    return encoded.withColumn(text_column, run(ids_column))
