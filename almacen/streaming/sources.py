"""Raw tables read as append-only streams, and where streaming state lives.

A raw table is a folder of files (or one file in the raw folder); files that
appear later are new rows.  Checkpoints and output tables go under shared
folders named by the session, one sub-folder per job and input folder, so a
restarted job resumes from its own progress.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from almacen.sources import fs
from almacen.sources.catalog import _locate, conform_to_schema
from almacen.sources.schemas import RAW_SCHEMAS
from almacen.sources.writers import warehouse_dir


def stream_raw_table(spark: SparkSession, raw_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a raw table, with declared types applied by name."""
    where = _locate(spark, raw_dir, table)
    if where is None:
        raise ValueError(f"raw table '{table}' is missing")
    path, fmt = where
    if fmt != "parquet":
        raise ValueError(f"streaming reads Parquet tables; '{table}' is {fmt}")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])
    return conform_to_schema(stream, RAW_SCHEMAS[table])


def _tag(raw_dir: str) -> str:
    return hashlib.sha1(raw_dir.encode("utf-8")).hexdigest()[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stream checkpoints.

    ``spark.sql.streaming.checkpointLocation`` if the session sets it, else a
    folder under ``spark.checkpoint.dir``, else one under the warehouse.
    """
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if configured:
        return configured
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return fs.join(shared, "almacen-streams")
    return fs.join(warehouse_dir(spark), "_checkpoints")


def job_locations(spark: SparkSession, job: str, raw_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """(checkpoint folder, output folder) of one streaming job over one input folder.

    The checkpoint is keyed by both the input and the output folder, so
    progress always belongs to the output it was made for.
    """
    output = fs.join(out_dir or fs.join(warehouse_dir(spark), "streams"), job, _tag(raw_dir))
    checkpoint = fs.join(checkpoint_root(spark), job, _tag(raw_dir + "|" + output))
    return checkpoint, output
