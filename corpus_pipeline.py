"""A corpus cleaning pipeline: each stage's result is written and read again as the next one's documents.

Toxic documents go, one document of each group of near copies stays, byte
strings that an earlier document holds are cut out, benchmark passages are
cut out, and the texts become SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.llm import stages
from almacen.session import stored
from almacen.sources import fs

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_copies),
    ("repeated_text", stages.cut_repeated_text),
    ("decontamination", stages.cut_benchmark_passages),
    ("tokens", stages.to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of what the stages keep of ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(fs.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
