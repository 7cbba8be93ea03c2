"""Surrogate keys that last: once an id has its number, no later load changes it.

The keys are kept as blocks.  Each batch of arriving ids looks up which have
no key yet, numbers those after the highest key of their dimension, and writes
them as one new block.  A block counts once its ``_SUCCESS`` marker is there,
so a stop leaves either the whole block or nothing, and a repeated batch finds
its ids numbered and adds none.  One stream at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.operators.keys import position_in_group
from almacen.sources import fs

KEYS = "dimension string, business_key bigint, surrogate_key bigint"


class KeyTable:
    """The stored keys of any number of dimensions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        """``dimension``, ``business_key`` and ``surrogate_key`` of all ids that have one."""
        blocks = [
            fs.join(self.root, name)
            for name, is_folder in fs.list_dir(self.spark, self.root)
            if is_folder and fs.exists(self.spark, fs.join(self.root, name, "_SUCCESS"))
        ]
        return self.spark.read.schema(KEYS).parquet(*blocks) if blocks else self.spark.createDataFrame([], KEYS)

    def add(self, ids: DataFrame) -> None:
        """Give every ``business_key`` of a ``dimension`` in ``ids`` a key unless it has one.

        Repeated ids count once and nulls are left out.  New ids are numbered
        in ascending order, range by range, so a dimension of any size is
        spread over many tasks.
        """
        keys = self.read()
        known = ids.dropna(subset=["dimension", "business_key"]).select("dimension", "business_key").distinct()
        new = known.join(keys, ["dimension", "business_key"], "left_anti")
        if new.isEmpty():
            return
        # One row per dimension.
        highest = keys.groupBy("dimension").agg(F.max("surrogate_key").alias("highest"))
        placed = position_in_group(new, ["dimension"], [F.col("business_key").asc()], "position")
        numbered = placed.join(F.broadcast(highest), "dimension", "left").select(
            "dimension", "business_key",
            (F.coalesce("highest", F.lit(0)) + F.col("position") + 1).cast("bigint").alias("surrogate_key"),
        )
        numbered.write.parquet(fs.join(self.root, f"block-{uuid.uuid4().hex}"))
