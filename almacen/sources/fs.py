"""Thin helpers over the Hadoop FileSystem of the session.

They work on any file system Spark is configured for (local, HDFS, object
stores), which is why they go through the JVM rather than ``os``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Entries of a folder as (name, is_directory), without descending."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted((st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file or folder; atomic on HDFS and local file systems."""
    fs, p = _path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; an existing file is an error."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    # A name that starts with a dot is no finished file.
    unfinished = p.getParent().suffix(f"/.{uuid.uuid4().hex}")
    stream = fs.create(unfinished, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(unfinished, p):
        raise FileExistsError(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])
