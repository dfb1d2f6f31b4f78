"""Cutting a job into parts that survive the loss of an executor, and sharing its memory."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    What follows reads the stored rows, also after an executor is lost.  Spark removes
    them when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _give_back() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, giving memory back to the machine before and after a task.

    Workers wait for later tasks and would otherwise keep what they once used, which adds up
    in a job of many stages.
    """
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _give_back()
        yield from run(batches)
        _give_back()
    return tidied
