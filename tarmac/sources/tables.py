"""Read the landed Parquet tables of a load root by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.warehouse import FlightLoad


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def flight_load(spark: SparkSession, root: str, rejected_at: str | None = None) -> FlightLoad:
    """A ``FlightLoad`` over all raw lines, both feed versions and the city list under ``root``."""
    return FlightLoad(
        raw=read_table(spark, root, "flight_rows"),
        airport_feed=read_table(spark, root, "airport_feed"),
        carrier_feed=read_table(spark, root, "carrier_feed"),
        cities=read_table(spark, root, "city_lookup").withColumnRenamed("city_id", "id"),
        rejected_at=rejected_at,
    )
