"""How much text passes between Spark and Python at once, and what Python workers keep afterwards."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Pass texts on in batches of ``BATCH_BYTES``, unless the session has a limit of its own.

    Spark's default of 64 MB is held several times for each task, outside the heap
    and in the Python worker, which small executors have no room for.
    """
    if SETTING not in spark.conf.getAll:
        spark.conf.set(SETTING, str(BATCH_BYTES))


def give_back_memory() -> None:
    """Return freed memory to the system, where the C library offers that.

    Python workers outlive their tasks.  What their allocators keep would add up
    with the heap of the executor and the other workers.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy[T](function: Callable[..., T], *args: object) -> T:
    """What ``function`` returns; all else that it took goes back to the system."""
    try:
        return function(*args)
    finally:
        give_back_memory()


def tidy_batches(
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` for ``mapInArrow``, giving back at the end of each task what it took."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            give_back_memory()

    return run
