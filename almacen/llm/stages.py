"""The stages of the corpus pipeline: each takes (spark, docs, folder) and returns what it keeps of docs.

``docs`` has the columns of ``documents``; ``folder`` holds the labels and
the benchmark.  All stages but the last return the same columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.contamination import WINDOW_WORDS, benchmark_hits, cut_hits
from almacen.llm.near_duplicates import near_duplicates
from almacen.llm.piece_tokens import encode_pieces
from almacen.llm.repeated_text import remove_repeated_text
from almacen.llm.toxicity import THRESHOLD, fit_toxicity, toxicity
from almacen.operators.keys import dense_key
from almacen.sources import fs
from almacen.llm.jobs import tokenizer_file


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and its number of characters."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents whose toxicity score reaches the threshold."""
    model = fit_toxicity(docs, spark.read.parquet(fs.join(folder, "labels.parquet")))
    return toxicity(docs, model, score_column="__toxicity").filter(F.col("__toxicity") < THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows that repeat both id and text are one document; different texts under
    one id are documents of their own.
    """
    columns, key = docs.columns, "doc_id"
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        # Ids do not tell the texts apart, so each gets a number in the order of the ids.
        texts = docs.withColumn("__digest", F.sha2("text", 256)).dropDuplicates(["doc_id", "__digest"])
        key = "__row"
        docs = dense_key(texts, "__number", ["doc_id", "__digest"]).withColumn(key, F.when(F.col("doc_id").isNotNull(), F.col("__number")))
    copies = near_duplicates(docs, id_column=key).filter("not kept").select(key).distinct()
    return docs.join(copies, key, "left_anti").select(*columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without byte strings that occurred earlier; characters cut in half go too."""

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([kept.decode(errors="ignore") for kept in column.to_pylist()], pa.string())

    changed = F.size("unrepeated.spans") > 0
    text = F.when(changed, F.arrow_udf(decode, "string")("unrepeated.kept")).otherwise(F.col("text"))
    return _with_text(remove_repeated_text(docs), text).select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the passages that stand in benchmark items.

    A passage of fewer than ``WINDOW_WORDS`` words, which only a short item
    gives, may be common speech.  It is cut only where it makes up at least
    half of the document's words.
    """
    benchmark = spark.read.parquet(fs.join(folder, "benchmark.parquet"))
    hits = benchmark_hits(docs, benchmark)

    def telling(span):
        n_words = span["end"] - span["start"]
        return (n_words >= WINDOW_WORDS) | (2 * n_words >= F.col("benchmark_hits.n_words"))

    hits = hits.withColumn("__cut", F.filter("benchmark_hits.spans", telling))
    return _with_text(hits, cut_hits("text", "__cut")).select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each text, with an end id."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens")
    )
