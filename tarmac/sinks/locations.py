"""Where jobs that write put their output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tarmac.output.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Folders that a task writes into at once; it sorts only the rows that belong to further ones.
OPEN_FILES = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write into several folders at once, so that they need not sort all their rows by folder first.

    A limit that the session has of its own is kept.
    """
    own = spark.conf.get(OPEN_FILES_CONF)
    if own == "0":
        spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, own)


def output_root(spark: SparkSession) -> str:
    """Root for written tables: ``tarmac.output.dir`` if set, else the session's warehouse folder.

    On a cluster both name shared storage; nothing is written to a
    machine-local temporary folder.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the output root for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``); a folder under the
    output root only when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{output_root(spark)}/_checkpoints"
        sc.setCheckpointDir(current)
    return current
