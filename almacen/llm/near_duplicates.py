"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact checks.

A document is the set of its distinct five-word shingles.  Two documents are
linked when the intersection of their sets is at least three quarters of
their union, and the components of these links are the groups of near
duplicates.

1. Equal sets are grouped by a digest; only one document of each goes on.
2. The MinHash samples of a set are cut into bands.  Documents that share a
   band are candidates.  With the default 72 bands of 6 samples a link at the
   threshold is missed with a chance below one in a million.
3. In each shared band the document with most company is the hub, and every
   other member is compared with it only.  The odd sketch of a document, the
   parities of its samples folded into a bitmap, gives a close estimate of
   the similarity from the population count of an XOR; pairs it puts clearly
   below the threshold go no further.  The others are confirmed on full sets.
4. Members of a hub's group that are still in another component are compared
   with the whole group on full sets, in blocks of bounded size, and only one
   link to each other component is returned.  No list of pairs is built.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm import text
from almacen.llm.prefilter import keep_possible
from almacen.llm.word_ids import batches_of
from almacen.llm.worker_memory import frugal, small_batches
from almacen.operators.components import connected_components
from almacen.session import stored

SHINGLE_WORDS = 5
BANDS, ROWS = 72, 6
SKETCH_BITS = 1024
#: Shingles that one block of a group may hold.
BLOCK_SHINGLES = 400_000

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FOLDED = text.fold_table(fold_case=True)
_ROLL = np.random.default_rng(20_240_229)
_FLIP = _ROLL.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
_SPREAD = _ROLL.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None] | np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle names of each text.

    A text of fewer words than a shingle has the whole sequence as its only
    one; a text without words, or null, has none.
    """
    for _, bounds, data in text.blocks(column):
        names, words = text.word_names(data, bounds, _SPACE, _FOLDED)
        runs = text.sequence_names(names, SHINGLE_WORDS)
        for start, end in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(runs[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                yield text.sequence_names(names[start:end], end - start)
            else:
                yield names[:0]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """One sample for each of the 432 orders of the shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, ((short[i : i + 512] ^ _FLIP) * _SPREAD).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of the number of samples that fall on each bit, as 64-bit integers."""
    slot = text.mix(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)))
    odd = np.bincount((slot % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float, deviations: float = 5.5) -> int:
    """How many bits of two odd sketches differ at most when the sets are this similar.

    The count lies above the returned one with a chance below one in ten million.
    """
    samples = BANDS * ROWS
    apart = 2 * samples * (1 - similarity)
    expected = SKETCH_BITS / 2 * (1 - math.exp(-2 * apart / SKETCH_BITS))
    sampling = 2 * math.sqrt(samples * similarity * (1 - similarity)) * math.exp(-2 * apart / SKETCH_BITS)
    folding = math.sqrt(SKETCH_BITS / 4 * (1 - math.exp(-4 * apart / SKETCH_BITS)))
    return math.ceil(expected + deviations * math.hypot(sampling, folding))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The ids and texts of a few megabytes at a time, so that what is made of them stays small."""
    for batch in batches:
        for row, column in batches_of(batch.column(1)):
            yield batch.column(0).slice(row, len(column)), column


@frugal
def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, column in _parts(batches):
        sizes, digests, bands, sketches = [], [], [], []
        for shingles in shingle_sets(column):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), bands.append(None), sketches.append(None)
                continue
            samples = minhash(shingles)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys = np.arange(BANDS, dtype=np.uint64)
            for row in samples.reshape(BANDS, ROWS).T:
                keys = text.mix(keys + row.astype(np.uint64))
            bands.append(keys.view(np.int64))
            sketches.append(odd_sketch(samples))
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "digest", "bands", "sketch"],
        )


@frugal
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, column in _parts(batches):
        sets = pa.array([s.view(np.int64) for s in shingle_sets(column)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, sets], ["id", "shingles"])


def similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _links_in_block(percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """One link from each outlier to every other component in the block that it is similar to."""
        sets, sizes = group["shingles"].to_list(), group["shingles"].str.len().to_numpy()
        component, ids = group["component"].to_numpy(), group["id"].to_numpy()
        owner = np.repeat(np.arange(len(group)), sizes)
        held = np.concatenate(sets)
        order = np.argsort(held, kind="stable")
        held, owner = held[order], owner[order]
        out = []
        for i in np.flatnonzero(group["outlier"].to_numpy()):
            low, high = np.searchsorted(held, sets[i], "left"), np.searchsorted(held, sets[i], "right")
            shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(low, high, strict=True)]), minlength=len(group))
            near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (component != component[i])
            _, first = np.unique(component[near], return_index=True)
            out += [(ids[i], x) for x in ids[near][first]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return compare


def _unsettled_links(pairs: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links inside the hubs' groups between members whose components still differ."""
    members = pairs.select("hub", F.col("member").alias("id"))
    members = members.union(members.select("hub", F.col("hub").alias("id")).distinct())
    labelled = members.join(labels, F.col("id") == F.col("node"), "left").select(
        "hub", "id", F.coalesce("component", "id").alias("component")
    )
    hubs = labelled.filter("hub = id").select("hub", F.col("component").alias("main"))
    marked = labelled.join(hubs, "hub").withColumn("outlier", F.col("component") != F.col("main"))
    sized = marked.join(sets.select("id", F.size("shingles").alias("n")), "id")
    blocks = sized.groupBy("hub").agg(
        *[
            F.greatest(F.lit(1), F.ceil(F.sum(F.when(side, F.col("n"))) / BLOCK_SHINGLES)).cast("int").alias(name)
            for name, side in (("outer", F.col("outlier")), ("inner", ~F.col("outlier")))
        ],
        F.count_if("outlier").alias("outliers"),
    )
    # An outlier block meets every block of the main component and, with the first of them, the
    # later outlier blocks; so each pair that matters is together in one task.
    placed = (
        marked.join(blocks.filter("outliers > 0"), "hub")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("outlier"), F.col("outer")).otherwise(F.col("inner"))))
        .withColumn(
            "meets",
            F.expr("""
                if(outlier,
                   concat(transform(sequence(0, inner - 1), j -> struct(cast(own as int) as i, j as j)),
                          if(outer > 1, flatten(transform(filter(sequence(0, outer - 1), o -> o <> own),
                             o -> array(struct(cast(least(o, own) as int) as i, cast(-greatest(o, own) as int) as j)))),
                             array())),
                   transform(sequence(0, outer - 1), i -> struct(i as i, cast(own as int) as j)))
            """),
        )
        .select("hub", "id", "component", "outlier", F.explode("meets").alias("block"))
    )
    return (
        placed.join(sets, "id")
        .groupBy("hub", "block")
        .applyInPandas(_links_in_block(percent), "a long, b long")
    )


def near_duplicates(documents: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    ``component_id`` is the smallest id that links reach, the row's own
    included, and ``kept`` marks the row that has it.  A text without words,
    or null, is linked with nothing.  Rows that repeat an id count as one
    document with several texts.  A row without an id keeps its null and is
    never linked.  Other columns are ignored.
    """
    columns = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kinds = "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    with small_batches(documents.sparkSession):
        signed = stored(columns.mapInArrow(_signatures, kinds), "signatures")
    known = signed.filter("id is not null and digest is not null")
    classes = known.groupBy("digest").agg(F.min("id").alias("first_id"))
    distinct = known.join(classes, "digest").filter("id = first_id").select("id", "bands", "sketch")

    keyed = distinct.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    buckets = stored(keyed.join(shared, "band"), "buckets")
    company = buckets.groupBy("id").agg(F.sum("members").alias("company"))
    ranked = buckets.join(company, "id").select("band", "id", F.struct(-F.col("company"), "id").alias("rank"))
    hubs = ranked.groupBy("band").agg(F.min("rank")["id"].alias("hub"))
    pairs = stored(
        buckets.join(hubs, "band").filter("hub <> id").select("hub", F.col("id").alias("member")).distinct(), "pairs"
    )

    needed = pairs.select(F.col("hub").alias("id")).union(pairs.select(F.col("member").alias("id"))).distinct()
    possible = keep_possible(columns, needed, "id")
    with small_batches(documents.sparkSession):
        sets = stored(possible.join(needed, "id").mapInArrow(_sets, "id long, shingles array<long>"), "shingles")
    sketches = distinct.select("id", "sketch")
    apart = F.expr("aggregate(zip_with(a.sketch, b.sketch, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    likely = (
        pairs.join(sketches.alias("a"), F.col("hub") == F.col("a.id"))
        .join(sketches.alias("b"), F.col("member") == F.col("b.id"))
        .filter(apart <= most_differing_bits(percent / 100))
        .select("hub", "member")
    )
    overlap = F.size(F.array_intersect("a.shingles", "b.shingles"))
    links = stored(
        likely.join(sets.alias("b"), F.col("member") == F.col("b.id"))
        .join(sets.alias("a"), F.col("hub") == F.col("a.id"))
        .filter(similar(overlap, F.size("a.shingles"), F.size("b.shingles"), percent))
        .select(F.col("hub").alias("a"), F.col("member").alias("b")),
        "links",
    )
    labels = connected_components(links, "a", "b")
    more = stored(_unsettled_links(pairs, sets, labels, percent), "links")
    labels = connected_components(labels.select("node", "component").union(more), "node", "component")

    groups = classes.join(labels, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("group_id")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id"))
    return signed.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
