"""JDBC sources: whole tables (optionally range-partitioned) and pushed-down queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partitioning: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a table.  ``partitioning`` = {column, lower, upper, num_partitions} splits the
    read into parallel range queries; without it the read is one task."""
    props = dict(properties or {})
    if partitioning:
        return spark.read.jdbc(
            url,
            table,
            column=str(partitioning["column"]),
            lowerBound=int(partitioning["lower"]),
            upperBound=int(partitioning["upper"]),
            numPartitions=int(partitioning["num_partitions"]),
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the result of ``sql``, evaluated by the database (aggregation pushed down)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
