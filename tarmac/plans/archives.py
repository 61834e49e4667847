"""A load that starts from real files: loose CSVs and zip archives in a landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.warehouse import FlightLoad
from tarmac.sources.files import discover_files, read_landed_flights
from tarmac.sources.landing import select_new_files


def load_landing_area(
    spark: SparkSession, root: str, airport_feed: DataFrame, carrier_feed: DataFrame, loaded: DataFrame | None = None
) -> DataFrame:
    """Facts from the CSV files under ``root``, at any depth and in any zip archive.

    Among files that share a name the path that sorts first is loaded, and names
    in ``loaded`` are skipped.  An archive that can't be read fails the load.
    """
    loaded = spark.createDataFrame([], "file_name string") if loaded is None else loaded
    files = select_new_files(discover_files(spark, root), loaded)
    return FlightLoad(read_landed_flights(spark, root, files), airport_feed, carrier_feed).facts
