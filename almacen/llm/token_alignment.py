"""Alignment of the tokens that two tokenizers give for the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, the text can be cut without splitting a token of either; the
tokens between two such cuts form a group, and every pair of a group is linked.

The cuts come from merging the two rows of token ends.  Instead of merging one
document after the other, a single state vector holds the next token of each
tokenizer for all documents of a batch, and every step advances all of them.
Documents are dealt into lanes of bounded length, so one long document does
not keep the step loop going for the others.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from almacen.llm.word_ids import WordIds, batches_of, packed, runs
from almacen.session import stored

#: Bytes of text that one lane of the merge covers.
LANE_BYTES = 2048
#: Bytes of text that are merged at once.
MERGED_BYTES = 2 << 20
#: Bytes of text whose links are looked up together, at least; one row of a table holds them.
BLOCK_BYTES = 8 << 20
#: Stands for a null id while documents are packed into blocks.
NO_ID = -(1 << 63)


def common_ends(
    ends_a: np.ndarray, bounds_a: np.ndarray, ends_b: np.ndarray, bounds_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``ends_a`` and in ``ends_b`` of the ends that both rows of a document share, in order.

    ``ends`` are the byte offsets where tokens end, ascending within each
    document, and ``bounds`` the documents' first places.  Both rows of a
    document must end at the same byte.
    """
    # Offsets that grow over the whole batch, so that lanes can be found by search.
    totals = np.zeros(len(bounds_a), dtype=np.int64)
    filled = np.diff(bounds_a) > 0
    totals[1:][filled] = ends_a[bounds_a[1:][filled] - 1]
    before = np.cumsum(totals)
    ends_a = ends_a + np.repeat(before[:-1], np.diff(bounds_a))
    ends_b = ends_b + np.repeat(before[:-1], np.diff(bounds_b))
    stops = np.arange(LANE_BYTES, before[-1] + LANE_BYTES + 1, LANE_BYTES)
    last_a, last_b = (np.searchsorted(ends, stops, side="right") for ends in (ends_a, ends_b))
    at_a, at_b = np.concatenate([[0], last_a[:-1]]), np.concatenate([[0], last_b[:-1]])
    # A sentinel ends both rows, so the last lane may look one place too far.
    ends_a, ends_b = np.append(ends_a, -1), np.append(ends_b, -2)
    found_a, found_b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    while True:
        going = (at_a < last_a) & (at_b < last_b)
        if not going.all():
            at_a, at_b, last_a, last_b = (x[going] for x in (at_a, at_b, last_a, last_b))
        if not len(at_a):
            break
        a, b = ends_a[at_a], ends_b[at_b]
        cut = a == b
        found_a.append(at_a[cut])
        found_b.append(at_b[cut])
        at_a, at_b = at_a + (a <= b), at_b + (b <= a)
    cuts_a, cuts_b = np.concatenate(found_a), np.concatenate(found_b)
    cuts_a.sort()
    cuts_b.sort()
    return cuts_a, cuts_b


def linked(cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the two tokens of every link, given the places of the groups' last tokens."""
    first_a = np.concatenate([[0], cuts_a[:-1] + 1]) if len(cuts_a) else cuts_a
    first_b = np.concatenate([[0], cuts_b[:-1] + 1]) if len(cuts_b) else cuts_b
    n_a, n_b = cuts_a - first_a + 1, cuts_b - first_b + 1
    a = runs(first_a, n_a)
    times = np.repeat(n_b, n_a)  # how many partners each token has
    return np.repeat(a, times), runs(np.repeat(first_b, n_a), times)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be printed, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))
        ]
        self.size_a, self.size_b = (np.array([len(x) for x in held], dtype=np.int64) for held in (self.bytes_a, self.bytes_b))
        self.flat = [np.frombuffer(b"".join(held), dtype=np.uint8) for held in (self.bytes_a, self.bytes_b)]
        self.words_a = WordIds(lambda words: packed(x.ids for x in self.a.encode_batch_fast(
            [f" {word}" for word in words.to_pylist()], add_special_tokens=False)))
        self.words_b = WordIds(lambda words: packed(self.b.encode(words.to_pylist(), num_threads=1)))
        # Each id as text with the sign that follows it, for readable groups.
        self.text_a, self.text_b = (
            {sign: np.array([f"{i}{sign}" for i in range(n)], dtype=object) for sign in signs}
            for n, signs in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
        )

    def _joined(self, ids: np.ndarray, bounds: np.ndarray, side: int) -> Iterator[bytes]:
        """The bytes of each text's tokens."""
        sizes = (self.size_a, self.size_b)[side]
        joined = self.flat[side][runs((np.cumsum(sizes) - sizes)[ids], sizes[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[bounds].tolist()
        return (joined[x:y] for x, y in zip(ends, ends[1:], strict=False))

    def align(self, texts: pa.Array) -> Iterator[tuple[int, Alignment]]:
        """(first row, alignment) of consecutive texts; those that either tokenizer does not keep in full have no tokens."""
        encoded = [words.encode(texts) for words in (self.words_a, self.words_b)]
        for row, part in batches_of(texts, MERGED_BYTES):
            found = []
            for ids, bounds in encoded:
                held = bounds[row : row + len(part) + 1]
                found.append((ids[held[0] : held[-1]], held - held[0]))
            whole = (b" " + text for text in part.cast(pa.binary()).to_pylist())
            joined = (self._joined(*found[side], side) for side in (0, 1))
            kept = np.array([len(w) > 1 and a == w == b for w, a, b in zip(whole, *joined, strict=True)], dtype=bool)
            rows = []
            for ids, bounds in found:
                sizes = np.diff(bounds)
                rows += [ids[np.repeat(kept, sizes)].astype(np.int64), np.concatenate([[0], np.cumsum(sizes * kept)])]
            yield row, Alignment(self, *rows)


class Alignment:
    """The groups and links of some documents."""

    def __init__(self, pair: TokenPair, a: np.ndarray, bounds_a: np.ndarray, b: np.ndarray, bounds_b: np.ndarray) -> None:
        self.pair, self.a, self.b, self.bounds_a, self.bounds_b = pair, a, b, bounds_a, bounds_b
        self.n_texts = len(bounds_a) - 1
        self.n_bytes = int(pair.size_a[a].sum())
        ends = []
        for sizes, ids, bounds in ((pair.size_a, a, bounds_a), (pair.size_b, b, bounds_b)):
            total = np.concatenate([[0], np.cumsum(sizes[ids])])
            ends.append(total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds)))
        self.cuts_a, self.cuts_b = common_ends(ends[0], bounds_a, ends[1], bounds_b)
        #: The first group of each document.
        self.groups = np.searchsorted(self.cuts_a, bounds_a)

    def readable(self) -> list[str]:
        """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = np.zeros(len(self.a), dtype=bool), np.zeros(len(self.b), dtype=bool)
        last_a[self.cuts_a], last_b[self.cuts_b] = True, True
        parts = np.empty(len(self.a) + len(self.b), dtype=object)
        # A token stands after all tokens of earlier groups, and one of the second tokenizer after its group's others.
        group_a = np.cumsum(last_a) - last_a
        group_b = np.cumsum(last_b) - last_b
        held_b = np.concatenate([[0], self.cuts_b + 1])
        for ids, last, texts, place in (
            (self.a, last_a, (self.pair.text_a[","], self.pair.text_a["|"]), np.arange(len(self.a)) + held_b[group_a]),
            (self.b, last_b, (self.pair.text_b[","], self.pair.text_b[";"]), np.arange(len(self.b)) + self.cuts_a[group_b] + 1),
        ):
            parts[place] = np.where(last, texts[1][ids], texts[0][ids])
        bounds = self.bounds_a + self.bounds_b
        return ["".join(parts[x:y].tolist())[:-1] for x, y in zip(bounds, bounds[1:], strict=False)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct id pairs of each document: (document, pair, occurrences); a pair is one 64-bit value."""
        a, b = linked(self.cuts_a, self.cuts_b)
        document = np.searchsorted(self.bounds_a, a, side="right") - 1
        pair = (self.a[a] << 32) | self.b[b]
        order = np.lexsort((pair, document))
        document, pair = document[order], pair[order]
        new = np.flatnonzero(np.concatenate([np.ones(min(1, len(pair)), dtype=bool), (np.diff(pair) != 0) | (np.diff(document) != 0)]))
        return document[new], pair[new], np.diff(new, append=len(pair))


@lru_cache(1)
def _pair(byte_level: str, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _row(name: str, values: np.ndarray, kind: type) -> tuple[str, bytes]:
    return name, values.astype(kind).tobytes()


def _block(rows: list[tuple]) -> pd.DataFrame:
    """One row for some documents: their figures, their distinct pairs, and which of these each document has."""
    columns = [np.concatenate(part) for part in zip(*(r[0] for r in rows), strict=True)]
    ids, n_a, n_b, n_groups, n_links = columns
    sizes = [len(r[0][0]) for r in rows]
    shifts = np.cumsum([0, *sizes[:-1]])
    document = np.concatenate([r[2] + shift for r, shift in zip(rows, shifts, strict=True)])
    pairs, place = np.unique(np.concatenate([r[3] for r in rows]), return_inverse=True)
    held = dict([
        _row("n_a", n_a, np.int64), _row("n_b", n_b, np.int64), _row("n_groups", n_groups, np.int64), _row("n_links", n_links, np.int64),
        _row("pairs", pairs, np.int64), _row("n_documents", np.bincount(place, minlength=len(pairs)), np.int32),
        _row("held", np.bincount(document, minlength=len(ids)), np.int32), _row("place", place, np.int32),
        _row("times", np.concatenate([r[4] for r in rows]), np.int32),
    ])
    return pd.DataFrame([{"ids": ids, "groups": [g for r in rows for g in r[1]], **held}])


BLOCKS = (
    "ids array<long>, groups array<string>, n_a binary, n_b binary, n_groups binary, n_links binary, "
    "pairs binary, n_documents binary, held binary, place binary, times binary"
)
REPORT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(
    documents: DataFrame,
    byte_level_path: str,
    pieces_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest_groups: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (a) with a SentencePiece model (b) over all texts.

    The first table has a row per document: ``id``, the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens in one group), ``n_best``
    (links that are the most common ones of their a id, ties included),
    ``count_sum`` (the sum of the links' counts) and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` or, with ``digest_groups``, as the SHA-256 of that
    text.  The second has the links themselves: ``a``, ``b``, ``n_documents``
    that hold the pair, and ``best``.

    The first tokenizer reads each text with a blank before it, which the
    second adds itself.  Texts that are null or empty, or whose bytes a
    tokenizer does not keep, have no tokens: zeros and an empty ``groups``.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces_path, "rb") as file:
        pieces = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        pair = _pair(byte_level, pieces)
        waiting: list[tuple] = []
        held = 0
        aligned = (
            (batch.column(0).slice(start + row, found.n_texts), found)
            for batch in batches for start, texts in batches_of(batch.column(1)) for row, found in pair.align(texts)
        )
        for ids, found in aligned:
            ids = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)
            document, pairs, times = found.links()
            n_links = np.bincount(document, weights=times, minlength=len(ids)).astype(np.int64)
            groups = found.readable()
            if digest_groups:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            figures = (ids, np.diff(found.bounds_a), np.diff(found.bounds_b), np.diff(found.groups), n_links)
            waiting.append((figures, groups, document, pairs, times))
            held += found.n_bytes
            if held >= BLOCK_BYTES:
                yield _block(waiting)
                waiting, held = [], 0
        if waiting:
            yield _block(waiting)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("groups", pa.list_(pa.string())), *((n, pa.binary()) for n in (
            "n_a", "n_b", "n_groups", "n_links", "pairs", "n_documents", "held", "place", "times"))])
        for block in align(batches):
            yield pa.RecordBatch.from_pandas(block, schema=schema, preserve_index=False)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    blocks = stored(texts.mapInArrow(align_batches, BLOCKS).withColumn("block", F.expr("uuid()")), "token-links")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, counts in zip(*(batch.column(i) for i in range(3)), strict=True):
                pairs = np.frombuffer(pairs.as_py(), dtype=np.int64)
                counts = np.frombuffer(counts.as_py(), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(pairs), pa.string()), pa.array(pairs), pa.array(counts)], ["block", "pair", "n"]
                )

    per_block = blocks.select("block", "pairs", "n_documents").mapInArrow(unpack, "block string, pair long, n int")
    totals = per_block.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    # One row per id of the first tokenizer, so its vocabulary bounds what is broadcast.
    most = totals.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n_documents").alias("most"))
    links = stored(
        totals.withColumn("a", F.shiftright("pair", 32)).join(F.broadcast(most), "a").select(
            "pair", "a", F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "n_documents",
            (F.col("n_documents") == F.col("most")).alias("best"),
        ),
        "token-link-counts",
    )

    def report(left: pa.Table, right: pa.Table) -> pa.Table:
        """The documents of one block with the counts of its pairs."""
        row = {name: left.column(name)[0] for name in left.column_names}
        numbers = {n: np.frombuffer(row[n].as_py(), np.int64) for n in ("n_a", "n_b", "n_groups", "n_links")}
        held, place, times = (np.frombuffer(row[n].as_py(), np.int32) for n in ("held", "place", "times"))
        pairs = right.column("pair").to_numpy()
        order = np.argsort(pairs)
        counts = right.column("n_documents").to_numpy()[order]
        best = right.column("best").to_numpy()[order]
        document = np.repeat(np.arange(len(held)), held)
        sums = np.zeros((2, len(held)), dtype=np.int64)
        if len(place):
            np.add.at(sums[0], document, times * best[place])
            np.add.at(sums[1], document, times * counts[place])
        return pa.table({
            "id": row["ids"].values, **numbers, "n_best": sums[0], "count_sum": sums[1], "groups": row["groups"].values,
        })

    wanted = per_block.select("block", "pair").join(links.select("pair", "n_documents", "best"), "pair")
    left = blocks.drop("pairs", "n_documents").groupBy("block")
    documents_out = left.cogroup(wanted.groupBy("block")).applyInArrow(report, REPORT)
    return documents_out.withColumn("id", F.nullif("id", F.lit(NO_ID))), links.drop("pair")
