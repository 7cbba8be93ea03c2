"""Tables maintained from ``foreachBatch``, with one folder per micro-batch.

In a :class:`VersionedTable` each folder is a full version of the table; in an
:class:`AppendedTable` it holds the rows that the micro-batch added.

Version ``N`` is written from version ``< N`` plus micro-batch ``N``.  Every
attempt writes a folder of its own (``v=<N>.<attempt>``), so replaying a
micro-batch after a failure writes the same content again without touching
earlier folders: the result is exactly-once without a transactional table
format.  Readers take the newest complete version (one whose ``_SUCCESS``
marker exists); complete attempts of one version hold the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from almacen.sources import fs

_PREFIX = "v="


class VersionedTable:
    def __init__(self, root: str):
        self.root = root

    def _versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        out = []
        for name, is_dir in fs.list_dir(spark, self.root):
            if is_dir and name.startswith(_PREFIX) and fs.exists(spark, fs.join(self.root, name, "_SUCCESS")):
                out.append((int(name[len(_PREFIX):].split(".")[0]), name))
        return sorted(out)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than ``before`` when given), or None."""
        versions = [(v, name) for v, name in self._versions(spark) if before is None or v < before]
        if not versions:
            return None
        return spark.read.parquet(fs.join(self.root, versions[-1][1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.parquet(fs.join(self.root, f"{_PREFIX}{version:012d}.{uuid.uuid4().hex}"))


class AppendedTable(VersionedTable):
    """A table that only grows: its rows are those of all micro-batches."""

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows of all complete micro-batches (older than ``before`` when given), or None."""
        attempts = dict(self._versions(spark))
        paths = [fs.join(self.root, name) for v, name in attempts.items() if before is None or v < before]
        return spark.read.parquet(*paths) if paths else None

    def added(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one complete micro-batch added."""
        return spark.read.parquet(fs.join(self.root, dict(self._versions(spark))[batch_id]))

    def append_new(self, batch: DataFrame, batch_id: int) -> None:
        """Append each distinct row of the micro-batch that no earlier one brought.

        Earlier rows are read from the table itself, so memory does not grow with them.
        """
        earlier = self.rows(batch.sparkSession, before=batch_id)
        distinct = batch.distinct()
        self.write(distinct if earlier is None else distinct.subtract(earlier), batch_id)
