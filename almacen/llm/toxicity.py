"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams of four, six and eight characters, case
ignored.  Each n-gram weighs the logarithm of how much more often toxic
training texts have it than others, and a logistic model on these scaled
features gives the score.  Only n-grams that speak for toxicity count, so no
amount of other text hides an insult, and a text scores as its most toxic
passage, so traces spread over a very long clean text do not add up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.llm.text import mix
from almacen.llm.worker_memory import frugal
from almacen.session import stored

LENGTHS = (4, 6, 8)
#: Bits of a hash that a first, quick look uses; whatever it lets through is compared in full.
SLOT_BITS = 20
COUNT_BITS = 22
#: Texts that must have an n-gram, and how unlikely chance must be (G-test), before it tells anything of other texts.
LEAST_TEXTS = 10
LEAST_G = 30.0
#: Labelled texts of each class that the model is fitted on at most; they are chosen by a hash of the id.
SAMPLE_ROWS = 5_000
#: Parts in which the sample is counted.
PARTS = 8
THRESHOLD = 0.3

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: A passage is two neighbouring blocks of so many characters.
_BLOCK = 2048


def grams(text: str | None) -> Iterator[np.ndarray]:
    """The 64-bit hashes of the n-grams that begin in each block of a text; they may repeat."""
    whole = f" {text or ''} ".lower()
    for start in range(0, len(whole), _BLOCK):
        block = whole[start : start + _BLOCK + max(LENGTHS) - 1]
        codes = np.frombuffer(block.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
        rolled, found = codes, [np.zeros(0, dtype=np.uint64)]
        for n in range(2, max(LENGTHS) + 1):
            if len(codes) < n:
                break
            rolled = rolled[:-1] * _MULTIPLIER + codes[n - 1 :]
            if n in LENGTHS:
                found.append(rolled[:_BLOCK])
        yield mix(np.concatenate(found))


def _distinct(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, sorted, and how often each occurs."""
    values = np.sort(np.concatenate([*parts, np.zeros(0, np.uint64)]))
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    return values[first], np.diff(first, append=len(values))


class GramTable:
    """Finds which of some n-grams, given by their sorted hashes, a text has."""

    def __init__(self, names: np.ndarray) -> None:
        self.names = names
        self.slots = np.zeros(1 << SLOT_BITS, dtype=bool)
        self.slots[names >> np.uint64(64 - SLOT_BITS)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The places in ``names`` of those that are among the hashes, each once."""
        held, _ = _distinct([hashes[self.slots[hashes >> np.uint64(64 - SLOT_BITS)]]])
        at = np.searchsorted(self.names, held)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == held[known]
        return at[known]


@dataclass(frozen=True)
class ToxicityModel:
    """The telling n-grams, their weights and the intercept of the log-odds."""

    table: GramTable
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        blocks = [self.table.places(hashes) for hashes in grams(text)]
        passages = zip(blocks, blocks[1:] or blocks, strict=False)
        odds = self.intercept + max(float(self.weights[np.union1d(a, b)].sum()) for a, b in passages)
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))


def _frequent(texts: Iterable[str | None], least: int) -> np.ndarray:
    """The n-grams that at least ``least`` of the texts have, sorted.

    A first pass counts texts per slot.  No n-gram is in more texts than its
    slot, so the second pass keeps only those of full slots, and memory does
    not grow with the many that occur once.
    """
    shift = np.uint64(64 - COUNT_BITS)
    per_slot = np.zeros(1 << COUNT_BITS, dtype=np.uint16)
    for text in texts:
        slots = _distinct([part >> shift for part in grams(text)])[0]
        per_slot[slots] = np.minimum(per_slot[slots], 65_534) + 1
    full = per_slot >= least
    names, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    waiting, size = [names], 0
    for text in chain(texts, [None]):
        waiting.append(_distinct([part[full[part >> shift]] for part in grams(text)])[0])
        size += len(waiting[-1])
        if size > 1 << 21 or text is None:
            found, n = _distinct(waiting)
            merged, _ = _distinct([names, found])
            total = np.zeros(len(merged), dtype=np.int64)
            total[np.searchsorted(merged, names)] = counts
            total[np.searchsorted(merged, found)] += n
            names, counts, waiting, size = merged, total, [], 0
    return names[counts >= least]


def fit(
    column: np.ndarray, held: np.ndarray, toxic: np.ndarray, ratio: np.ndarray, toxic_share: float, rounds: int = 150
) -> tuple[np.ndarray, float]:
    """Weights of the telling n-grams and the intercept.

    ``column`` has the places of each text's n-grams, text after text, and
    ``held`` how many each text has.  ``ratio`` are the n-grams' log-count ratios and ``toxic_share`` the share
    of toxic texts where the scores will be used.
    """
    n = np.bincount(toxic.astype(np.int64), minlength=2)
    row = np.repeat(np.arange(len(held)), held)
    value = ratio[column]
    weight, bias = np.zeros(len(ratio)), 0.0
    balance = np.where(toxic, 0.5 / max(1, n[1]), 0.5 / max(1, n[0]))
    squares, bias_squares = np.full(len(ratio), 1e-8), 1e-8
    for _ in range(rounds):
        odds = bias + np.bincount(row, weights=weight[column] * value, minlength=len(held))
        error = balance * (1 / (1 + np.exp(-np.clip(odds, -40, 40))) - toxic)
        slope = np.bincount(column, weights=error[row] * value, minlength=len(ratio)) + 4e-3 * weight
        squares += slope**2
        bias_squares += error.sum() ** 2
        weight = np.maximum(0, weight - 0.1 * slope / np.sqrt(squares))
        bias -= 0.1 * error.sum() / np.sqrt(bias_squares)
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    return weight * ratio, float(bias + np.log(share / (1 - share)))


def _counted(sample: DataFrame, table: GramTable, n: dict[bool, int]) -> tuple[np.ndarray, np.ndarray]:
    """Of the n-grams in ``table``, the places of those that tell toxic texts from others, and their log-count ratios."""
    shared = sample.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(shared.value.names)), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[int(toxic), shared.value.places(np.concatenate(list(grams(text))))] += 1
        place = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(place), *(pa.array(c[place]) for c in counts)], ["place", "clean", "toxic"])

    totals = sample.mapInArrow(count, "place long, clean long, toxic long").groupBy("place").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    both = F.col("clean") + F.col("toxic")
    ratio = F.log((F.col("toxic") + 1) / (n[True] + 2)) - F.log((F.col("clean") + 1) / (n[False] + 2))

    def surprise(label: str, size: int) -> Column:
        return F.col(label) * F.log(F.greatest(label, F.lit(1)) / (both * (size / sum(n.values()))))

    telling = (both >= LEAST_TEXTS) & (ratio >= 1) & (2 * (surprise("clean", n[False]) + surprise("toxic", n[True])) >= LEAST_G)
    found = totals.filter(telling).select("place", ratio.alias("ratio")).orderBy("place").toArrow()
    return found["place"].to_numpy(), found["ratio"].to_numpy()


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model on the documents that ``labels`` marks as toxic (1) or not (0).

    At most ``rows`` texts of each class are used.  Rows without an id or a
    label are ignored.  Without texts of both classes every text gets a score near 0.
    N-grams are counted where the texts are; the caller's process receives
    the telling ones and which of them each text has.
    """
    marks = labels.select(F.col(id_column).alias("id"), "toxic")
    # Only ids are sampled first, so no more texts than needed are moved.
    known = marks.filter("toxic in (0, 1)")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = None
    for label in (0, 1):
        part = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(rows)
        chosen = part if chosen is None else chosen.union(part)
    texts = documents.select(F.col(id_column).alias("id"), "text").join(F.broadcast(chosen), "id")
    sample = stored(
        texts.select("text", F.col("toxic").cast("boolean").alias("toxic"), "id").repartition(PARTS, F.xxhash64("id", F.lit(1))),
        "toxicity-sample",
    ).select("text", "toxic")
    n = {False: 0, True: 0} | {row[0]: row[1] for row in sample.groupBy("toxic").count().collect()}
    if not n[True] or not n[False]:
        return ToxicityModel(GramTable(np.zeros(0, np.uint64)), np.zeros(0), -10.0)
    # No n-gram in fewer toxic texts can reach the G-test's limit, and one in so many is in its share of them in some part.
    least = int(np.ceil(LEAST_G / 2 / np.log(sum(n.values()) / n[True]) / PARTS))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _frequent([text or "" for batch in batches for text in batch.column(0).to_pylist()], least)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])

    toxic_parts = sample.filter("toxic").select("text")
    # Arrow columns keep what the caller's process receives to a few bytes a value.
    names = toxic_parts.mapInArrow(frequent, "gram long").distinct().toArrow()["gram"].to_numpy()
    names = np.sort(names.view(np.uint64))
    place, ratio = _counted(sample, GramTable(names), n)
    table = GramTable(names[place])
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [shared.value.places(np.concatenate(list(grams(text)))) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(held, pa.list_(pa.int64()))], ["toxic", "held"])

    found = sample.mapInArrow(look, "toxic boolean, held array<long>").orderBy("toxic", "held").toArrow()
    held = found["held"].combine_chunks()
    counts = np.diff(held.offsets.to_numpy())
    weights, intercept = fit(held.flatten().to_numpy(), counts, found["toxic"].to_numpy().astype(bool), ratio, share)
    return ToxicityModel(table, weights, intercept)


def toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1 for every whole text; higher is likelier toxic.

    Null counts as an empty text, which gets the score of a text without any
    telling n-gram.  An existing column of the same name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @frugal
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([shared.value.score(text) for text in column.to_pylist()], pa.float64())

    return documents.withColumn(
        score_column, F.arrow_udf(score, "double").asNondeterministic()(F.col(text_column).cast("string"))
    )
