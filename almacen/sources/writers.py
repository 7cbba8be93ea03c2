"""Writing warehouse tables.

Tables are written as Parquet (or headed CSV for BI exports) under a
warehouse folder.  When a job is not given one, the folder comes from the
session: ``spark.almacen.warehouse.dir`` if set, else an ``almacen`` folder
under ``spark.sql.warehouse.dir``; on a cluster both name shared storage.

Publishing is two-phase.  Every table of a run is first written in full to a
staging folder that this run creates; only when all of them are written
does each one move into place by a folder rename.  A stopped or failed run
therefore never leaves a half-written table visible, and the previous
version of a replaced table is kept in that run's folder rather than
deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from almacen.sources import fs

WAREHOUSE_CONF = "spark.almacen.warehouse.dir"
RUNS_FOLDER = "_runs"

#: Partition folders that one task writes to at once.  Beyond these, Spark sorts the task's remaining rows by folder.
OPEN_FOLDERS = 128


def warehouse_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """The warehouse folder: the explicit one, the configured one, or one under the SQL warehouse."""
    if explicit:
        return explicit
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return fs.join(spark.conf.get("spark.sql.warehouse.dir"), "almacen")


@contextmanager
def _folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Write partition folders without sorting each task's rows first, as that sort spills wide rows to disk."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), OPEN_FOLDERS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write one table, replacing whatever the path held."""
    if partition_by:
        with _folders_side_by_side(df.sparkSession):
            _write(df.write.mode("overwrite").partitionBy(*partition_by), path, fmt)
    else:
        _write(df.write.mode("overwrite"), path, fmt)


def _write(writer: DataFrameWriter, path: str, fmt: str) -> None:
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        )
        writer.csv(path)
    else:
        # About a quarter smaller than Spark's default, and every Parquet reader knows it.
        writer.parquet(path, compression="zstd")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return (
            spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        )
    return spark.read.parquet(path)


class Publication:
    """Tables staged under one run folder and published together.

    :meth:`stage` writes a table in full under ``root/_runs/<run>/staged``;
    staged tables can be read back to build further tables of the same run.
    :meth:`commit` moves each staged table to ``root/<name>``, first moving
    any previous version aside into the run folder.  Nothing under ``root``
    changes before :meth:`commit`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.run_dir = fs.join(root, RUNS_FOLDER, uuid.uuid4().hex)
        self.staged: dict[str, str] = {}

    def stage(self, name: str, df: DataFrame, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
        path = fs.join(self.run_dir, "staged", name)
        write_table(df, path, fmt, partition_by)
        self.staged[name] = path
        return path

    def commit(self) -> dict[str, str]:
        final = {}
        for name, path in self.staged.items():
            target = fs.join(self.root, name)
            if fs.exists(self.spark, target):
                fs.mkdirs(self.spark, fs.join(self.run_dir, "replaced"))
                if not fs.rename(self.spark, target, fs.join(self.run_dir, "replaced", name)):
                    raise RuntimeError(f"could not move the previous '{name}' aside")
            if not fs.rename(self.spark, path, target):
                raise RuntimeError(f"could not publish '{name}'")
            final[name] = target
        return final


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    partition_by: Mapping[str, list[str]] | None = None,
) -> dict[str, str]:
    """Write every table to staging, then move each into ``root/<name>``.

    Returns the final path of each table.  Nothing in ``root`` changes until
    every staged write has succeeded.
    """
    publication = Publication(spark, root)
    for name, df in tables.items():
        publication.stage(name, df, fmt, (partition_by or {}).get(name))
    return publication.commit()


def publish_table(spark: SparkSession, df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> str:
    """Publish one table (see :func:`publish_tables`)."""
    parts = {name: partition_by} if partition_by else None
    return publish_tables(spark, {name: df}, root, fmt, parts)[name]
