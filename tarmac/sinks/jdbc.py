"""JDBC sink: replace a relational table's rows, keeping its definition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partitions: int | None = None,
    batch_size: int = 5000,
) -> None:
    """Overwrite ``table`` by truncating it, with ``partitions`` parallel writers
    (each one transaction) inserting ``batch_size`` rows per round trip."""
    out = df.repartition(partitions) if partitions else df
    (
        out.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties or {}))
    )
