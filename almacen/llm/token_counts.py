"""Token counts of texts, each distinct text encoded once for all runs.

A cache folder holds one row per text and tokenizer: the digest of the text's
content, the digest of the tokenizer and the count.  A run joins its texts to
these rows by digest, encodes the distinct texts that have none, and appends
their counts, so a later run over a corpus that grew pays for what is new.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.prefilter import keep_possible
from almacen.llm.token_files import WordTokenizer
from almacen.llm.word_ids import batches_of, packed
from almacen.session import stored
from almacen.sources import fs

COUNTS = "digest binary, n_tokens long, tokenizer string"


@lru_cache(2)
def _counter(definition: bytes, is_json: bool) -> Callable[[pa.Array], np.ndarray]:
    """Counts the tokens of some texts as the tokenizer's own library does."""
    if not is_json:
        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: packed(processor.encode(texts.to_pylist(), num_threads=1))[1]
    try:
        words = WordTokenizer(definition.decode())
        return lambda texts: np.diff(words.encode(texts)[1])
    except ValueError:  # its words influence each other, so texts go to the library whole
        tokenizer = tokenizers.Tokenizer.from_str(definition.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: np.array([len(x) for x in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)])


def _folds_space(definition: bytes, is_json: bool) -> bool:
    """Whether a run of white space means the same to the tokenizer as one blank."""
    steps = json.loads(definition).get("normalizer") or {} if is_json else {}
    return any(
        step.get("type") == "Replace" and step.get("pattern") == {"Regex": "\\s+"} and step.get("content") == " "
        for step in steps.get("normalizers", [steps])
    )


def _stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest`` and ``n_tokens``, once each even where two runs appended the same text."""
    held = spark.createDataFrame([], COUNTS)
    if fs.exists(spark, cache):
        held = spark.read.schema(COUNTS).parquet(cache)
    return held.filter(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id of every row of ``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    Tokens are counted without begin, end or other added tokens, by the
    tokenizers library for a ``.json`` file and by sentencepiece for any other.
    A null text counts as empty; repeated rows, and rows with a null id, are
    all returned; other columns are not.  ``cache`` is the folder of stored
    counts, made where it is absent; several tokenizers can share it.
    """
    spark, is_json = documents.sparkSession, tokenizer_path.endswith(".json")
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    library = tokenizers.__version__ if is_json else sentencepiece.__version__
    version = hashlib.sha256(definition + library.encode()).hexdigest()

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    content: Column = F.regexp_replace(text, r"\s+", " ") if _folds_space(definition, is_json) else text
    digest = F.unhex(F.sha2(content, 256))
    rows = stored(
        documents.select(
            F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")
        ),
        "text-digests",
    )
    missing = rows.select("digest").distinct().join(_stored_counts(spark, cache, version), "digest", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = _counter(definition, is_json)
        for batch in batches:
            for row, texts in batches_of(batch.column(1)):
                digests = batch.column(0).slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([digests, pa.array(counted(texts), pa.int64())], ["digest", "n_tokens"])

    texts = keep_possible(documents.select(digest.alias("digest"), content.alias("content")), missing, "digest")
    # Equal digests mean equal contents, so any copy will do; partial aggregation drops most before the shuffle.
    distinct = texts.groupBy("digest").agg(F.first("content").alias("content")).join(missing, "digest")
    counts = distinct.select("digest", "content").mapInArrow(count, "digest binary, n_tokens long")
    counts.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    return rows.join(_stored_counts(spark, cache, version), "digest").select(id_column, "n_bytes", "n_tokens")
