"""Winnowing fingerprints of documents, with built-in functions only.

Every run of four words has a hash, built up by joining the hashes of
neighbouring runs, and of every eight consecutive hashes the least is chosen,
the rightmost of equal ones.  Two texts that share eleven words in a row
therefore share a chosen hash at the same place of that passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW_GRAMS = 8
#: A choice holds the upper 40 bits of the hash and, inverted, the low 24 bits of the position.
_PLACES = (1 << 24) - 1


def _neighbours(values: str, distance: int, join) -> Column:
    """``join`` applied to every value and the one ``distance`` further on."""
    n = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(distance + 1), n), join)


def winnow(texts: DataFrame, text_column: str, out: str) -> DataFrame:
    """``texts`` with ``out``, the choices of the text in order, without repeats.

    Case and the amount of white space make no difference.  A text of fewer
    than four words has one hash of all its words, and one without words, or
    null, has none.
    """
    spaced = F.translate(F.lower(F.coalesce(F.col(text_column), F.lit(""))), "\t\n\x0b\f\r", "     ")
    step = texts.withColumn("__words", F.array_remove(F.split(spaced, " "), ""))
    step = step.withColumn("__1", F.transform("__words", lambda w: F.xxhash64(w)))
    # Each of these columns is used more than once, so Spark computes it once and keeps it.
    for size in (1, 2):
        step = step.withColumn(f"__{2 * size}", _neighbours(f"__{size}", size, lambda a, b: F.xxhash64(a, b)))
    few = F.when(F.size("__words") > 0, F.array(F.xxhash64(F.array_join("__words", " ")))).otherwise(F.array().cast("array<bigint>"))
    grams = F.when(F.size("__words") >= GRAM_WORDS, F.col("__4")).otherwise(few)
    placed = F.transform(
        grams, lambda h, i: h.bitwiseAND(~_PLACES).bitwiseOR(F.lit(_PLACES) - F.pmod(i, F.lit(_PLACES + 1)))
    )
    step = step.withColumn("__least1", placed)
    for size in (1, 2, 4):
        step = step.withColumn(f"__least{2 * size}", _neighbours(f"__least{size}", size, lambda a, b: F.least(a, b)))
    short = F.when(F.size("__least1") > 0, F.array(F.array_min("__least1"))).otherwise(F.col("__least1"))
    chosen = F.when(F.size("__least1") >= WINDOW_GRAMS, F.array_distinct("__least8")).otherwise(short)
    return step.withColumn(out, chosen).drop("__words", "__1", "__2", "__4", "__least1", "__least2", "__least4", "__least8")


def positions(choices: Column) -> Column:
    """The word at which each chosen run begins, from 0."""
    return F.transform(choices, lambda x: F.lit(_PLACES) - x.bitwiseAND(_PLACES))


def hashes(choices: Column) -> Column:
    return F.transform(choices, lambda x: F.shiftright(x, 24))


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two columns of :func:`hashes`; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)) - shared
    return F.when(either == 0, F.lit(1.0)).otherwise(shared / either)


def with_next_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text of the next id, and after the last id that of the first.

    Ids are cut into ranges at their quantiles and each range is sorted on
    its own; the first document of a range is also sent to the end of the
    range before.  So each text is shuffled once, and no range depends on how
    ids are spread.  Null ids come first and count as one.
    """
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("key"),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
    )
    n = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / n for i in range(1, n)]
    least, inner = texts.agg(F.min("key"), F.percentile_approx("key", cuts, 20 * n)).first()
    firsts = sorted({least, *(inner or [])} - {None})
    if not firsts:
        return texts.select("id", "text", F.lit(None).cast("string").alias("next_text"))
    bounds = F.lit(firsts)
    ranged = texts.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))) - 1)
    before = F.pmod(F.col("range") - 1, F.lit(len(firsts)))
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("extra"))
    copy = F.struct(before.alias("range"), F.lit(True).alias("extra"))
    is_first = F.array_contains(bounds, F.col("key"))
    sent = ranged.select(
        "key", "id", "text", F.explode(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))).alias("to")
    )
    order = Window.partitionBy("to.range").orderBy("to.extra", "key", "text")
    return sent.withColumn("next_text", F.lead("text").over(order)).filter("not to.extra").select("id", "text", "next_text")
