"""Folders for files that an operator writes and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which all executors reach, or under the warehouse if that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"
