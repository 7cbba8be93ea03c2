"""Removal of exact byte strings that occurred earlier in the corpus, by distributed prefix doubling.

A string of ``length`` bytes (100 by default) is repeated when it also starts
earlier: in a document with a smaller id, or earlier in the same one.  Every
byte that a repeated string covers is removed.

Prefix doubling names the string of 2h bytes at a position by the pair of the
names at the position and h bytes further on.  Here a name is a 64-bit value
made from that pair, so equal strings have equal names in every task, and
Spark sorts the positions by name and drops those whose name is unique:

1. At 48 bytes, only sampled positions are sorted.  Of the 53 starts of
   48-byte strings inside a 100-byte string, the one with the least name is
   its anchor, so equal strings have equal anchors and about one position in
   27 is one.  An anchor whose name is unique has no repeated string.
2. At 100 bytes, anchors of the same name are sorted by the names of all the
   strings they stand for.  Where these agree with an earlier anchor, the
   whole run is repeated.
3. Runs that agree in part are opened: their single positions are sorted by
   the 100-byte name, and all but the first of each name are repeated.

No group is gathered in one task, apart from the sort of its narrow rows, and
a batch drops the repeats within itself from that sort beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm import text
from almacen.llm.prefilter import keep_possible
from almacen.llm.worker_memory import frugal
from almacen.session import stored

LENGTH = 100
PHRASE = 48
#: Longer texts are cut into pieces that overlap by one string, so memory stays bounded.
PIECE_BYTES = 1 << 22

_CODES = text.fold_table(fold_case=False)
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_LOW = np.uint64(0xFFFFFFFF)
#: A place holds 15 bits of the text's hash, 32 bits of the start and 7 bits of the run's further starts.
_RUN_BITS, _TEXT_SHIFT = 7, 39


def _pair(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of strings that are ``offset`` bytes longer: from the pairs of names that far apart."""
    out = names[: len(names) - offset] * _LEFT
    out += names[offset:] * _RIGHT
    out ^= out >> np.uint64(32)
    return out


def _names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all strings of ``PHRASE`` and of ``length`` bytes; there must be one at least."""
    names, h, phrase = _CODES[data], 1, None
    while h < length:
        if h <= PHRASE < 2 * h:
            phrase = _pair(names, PHRASE - h) if h < PHRASE else names
        step = min(h, length - h)
        names, h = _pair(names, step), h + step
    return phrase, names


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    h = 1
    while 2 * h <= width:
        values, h = np.minimum(values[:-h], values[h:]), 2 * h
    return np.minimum(values[: len(values) - (width - h)], values[width - h :]) if h < width else values


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, offset in the text, bounds, bytes) of blocks that hold a whole string at least."""
    for row, bounds, data in text.blocks(column):
        step = PIECE_BYTES if len(data) > PIECE_BYTES else len(data)
        for offset in range(0, len(data), max(1, step)):
            piece = data[offset : offset + step + length - 1]
            if len(piece) >= length:
                yield row, offset, np.clip(bounds - offset, 0, len(piece)), piece


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: row, first start, further starts, anchor's name, name of the whole run."""
    phrase, whole = _names(data, length)
    at = np.arange(len(phrase), dtype=np.uint64)
    least = _sliding_least((phrase & ~_LOW) | (_LOW - at), length - PHRASE + 1)
    anchor = (_LOW - (least & _LOW)).astype(np.int64)
    starts = np.arange(len(whole))
    row = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + length <= bounds[row + 1]
    fresh = np.ones(len(starts), dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(fresh & inside)
    # A document's starts are followed by starts that run over its end, so the next change ends a run.
    ends = np.flatnonzero(np.append(fresh[1:] | (inside[:-1] & ~inside[1:]), True))
    more = ends[np.searchsorted(ends, first)] - first
    anchor = anchor[first]
    shape = ((anchor - first) << 8 | more).astype(np.uint64)
    return row[first], first, more, phrase[anchor], text.mix(whole[first] * _LEFT + whole[first + more] * _RIGHT + shape)


def _anchors(length: int):
    @frugal
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            hashes = batch.column(1).to_numpy()
            found = []
            for row, offset, bounds, data in _pieces(batch.column(2), length):
                rows, first, more, phrase, context = _runs(data, bounds, length)
                rows = rows + row
                start = first - bounds[rows - row] + offset
                found.append((ids[rows], hashes[rows] << _TEXT_SHIFT | start << _RUN_BITS | more, phrase, context))
            if not found:
                continue
            owner, place, phrase, context = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((place, owner, context))
            owner, place, phrase, context = owner[order], place[order], phrase[order], context[order]
            again = np.zeros(len(order), dtype=bool)
            again[1:] = (context[1:] == context[:-1]) & ((owner[1:] != owner[:-1]) | (place[1:] != place[:-1]))
            # A row equal to the first of its context, from a repeated input row, is no repeat.
            head = np.maximum.accumulate(np.where(np.append(True, context[1:] != context[:-1]), np.arange(len(order)), 0))
            again &= (owner != owner[head]) | (place != place[head])
            phrase[again] = text.mix(owner[again].astype(np.uint64) * _LEFT + place[again].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(phrase.view(np.int64)),
                    pa.array(context.view(np.int64), mask=again),
                    pa.array(owner),
                    pa.array(place),
                ],
                ["phrase", "context", "id", "place"],
            )

    return find


def _starts(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (places >> _RUN_BITS) & 0xFFFFFFFF, places & ((1 << _RUN_BITS) - 1)


def _opened(length: int):
    @frugal
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, hashes = batch.column(3), batch.column(1).to_numpy()
            for row, offset, bounds, data in _pieces(batch.column(2), length):
                whole = _names(data, length)[1]
                at, owner = [], []
                for i in range(len(bounds) - 1):
                    places = runs[row + i].values.to_numpy()
                    first, more = _starts(places[places >> _TEXT_SHIFT == hashes[row + i]])
                    if not len(first):
                        continue
                    begin = np.repeat(first - np.cumsum(np.append(0, more[:-1] + 1)), more + 1)
                    starts = begin + np.arange(len(begin)) - offset + bounds[i]
                    # Pieces of a long text share their last starts; each belongs to one of them.
                    own = (starts >= 0) & (starts < (PIECE_BYTES if len(bounds) == 2 else len(whole))) & (starts < len(whole))
                    at.append(starts[own])
                    owner.append(np.full(own.sum(), i))
                if at:
                    at, owner = np.concatenate(at), np.concatenate(owner)
                    start = at - bounds[owner] + offset
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(whole[at].view(np.int64)),
                            batch.column(0).take(pa.array(owner + row)),
                            pa.array(hashes[owner + row] << _TEXT_SHIFT | start << _RUN_BITS),
                        ],
                        ["name", "id", "place"],
                    )

    return names


def _without(length: int):
    def cut(places: pd.Series, hashes: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for found, own, value in zip(places, hashes, texts, strict=True):
            data = (value or "").encode()
            if found is None:
                out.append((data, len(data), []))
                continue
            first, more = _starts(found[found >> _TEXT_SHIFT == own])
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + more + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            change = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans = [{"start": a, "end": b} for a, b in change.reshape(-1, 2).tolist()]
            out.append((np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), len(data), spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "spans"])

    return F.pandas_udf(cut, "kept binary, n_bytes long, spans array<struct<start: long, end: long>>")


def remove_repeated_text(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every row of ``documents`` with the struct ``unrepeated``: ``kept``, ``n_bytes`` and ``spans``.

    ``kept`` holds the UTF-8 bytes that remain, ``n_bytes`` the length before
    and ``spans`` the bounds of the maximal removed runs.  ``length`` may be
    49 to 175.  A null text counts as empty, a null id as smaller than any
    other.  Rows that repeat both id and text are one document and get the
    same result; of different texts under one id, any may count as earlier.
    """
    if not PHRASE < length < PHRASE + (1 << _RUN_BITS):
        raise ValueError("length must be from 49 to 175")
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    hashed = F.xxhash64(text_column).bitwiseAND(0x7FFF)
    texts = documents.select(key.alias("id"), hashed.alias("hash"), F.col(text_column).alias("text"))
    anchors = texts.mapInArrow(_anchors(length), "phrase long, context long, id long, place long")
    order = Window.partitionBy("phrase", "context").orderBy("id", "place")
    ranked = anchors.withColumn("rank", F.rank().over(order))
    same = Window.partitionBy("phrase")
    agree = F.min("context").over(same) == F.max("context").over(same)
    repeated = F.col("context").isNull() | (F.col("rank") > 1)
    runs = stored(
        ranked.withColumn("agree", agree)
        .select("id", "place", repeated.alias("repeated"), "agree")
        .filter("repeated or not agree")
        .drop("agree"),
        "repeated-runs",
    )
    parts = runs.filter("not repeated").groupBy("id").agg(F.collect_list("place").alias("runs"))
    opened = keep_possible(texts, parts, "id").join(parts, "id").select("id", "hash", "text", "runs")
    singles = opened.mapInArrow(_opened(length), "name long, id long, place long")
    later = F.rank().over(Window.partitionBy("name").orderBy("id", "place")) > 1
    more = singles.withColumn("repeated", later).filter("repeated").select("id", "place")
    gone = runs.filter("repeated").select("id", "place").union(more).groupBy("id").agg(F.collect_list("place").alias("__runs"))
    return (
        documents.withColumn("__id", key)
        .join(gone.withColumnRenamed("id", "__id"), "__id", "left")
        .withColumn("unrepeated", _without(length)("__runs", hashed, text_column))
        .drop("__id", "__runs")
    )
