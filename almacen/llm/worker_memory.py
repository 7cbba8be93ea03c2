"""Large objects that Python workers keep from one task to the next.

Spark uses its Python workers again, so a tokenizer built for one stage would
hold its memory while later stages run.  Tasks that need the memory free it.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

#: Rows of whole texts that Spark sends to a worker at once.
BATCH_ROWS = 500
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

Built = TypeVar("Built")
_kept: dict[tuple, object] = {}
#: Of the GNU C library; others have no such function.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def kept(build: Callable[..., Built], *arguments) -> Built:
    """``build(*arguments)``, built once per worker until :func:`free_kept` runs."""
    key = (build, *arguments)
    if key not in _kept:
        _kept[key] = build(*arguments)
    return _kept[key]


def free_kept() -> None:
    """Drop what earlier tasks of this worker have kept, and return free memory to the system."""
    if _kept:
        _kept.clear()
        gc.collect()  # a tokenizer and its memory of words refer to each other
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` with :func:`free_kept` before and after it, since the worker stays while Spark sorts what it returned."""

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        free_kept()
        yield from task(batches)
        free_kept()

    return run


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hold few texts at once, both in the executor and in its workers."""
    before = spark.conf.get(_ROWS_SETTING)
    spark.conf.set(_ROWS_SETTING, str(min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(_ROWS_SETTING, before)
