"""Streaming load and running reports.

Raw lines (or landing-manifest rows) arrive as a file stream.  Running
aggregates keep their state in the query's checkpoint, so a restarted query
resumes where it stopped; each micro-batch's result is written under its
epoch number, so a replayed epoch rewrites the same folder.  The file loader
publishes each micro-batch as one warehouse batch, and the file names committed
with it make a replayed micro-batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.operators.cleansing import clean_flights
from tarmac.plans.reports import disrupted
from tarmac.plans.warehouse import FlightLoad
from tarmac.schemas import FACT_COLUMNS, RAW_FLIGHT_SCHEMA, SOURCE_FILE
from tarmac.sinks.warehouse import Warehouse
from tarmac.sources.landing import select_new_files

RAW_LINE_SCHEMA = StructType([StructField(SOURCE_FILE, StringType(), True), *RAW_FLIGHT_SCHEMA.fields])


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines arriving as Parquet files under ``path`` (a folder or a file pattern)."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _epoch_writer(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    return write


def run_available(stream: DataFrame, out_dir: str, checkpoint: str, mode: str) -> None:
    """Process everything available now, writing each micro-batch's output under its epoch."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last epoch's rows of a complete-mode result."""
    df = spark.read.parquet(out_dir)
    last = df.agg(F.max("epoch").alias("epoch"))
    return df.join(F.broadcast(last), "epoch", "left_semi").drop("epoch")


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Per key, the value from the last epoch that updated it (update-mode results)."""
    df = spark.read.parquet(out_dir)
    rest = [c for c in df.columns if c not in (*keys, "epoch")]
    last = df.groupBy(*keys).agg(F.max(F.struct("epoch", *rest)).alias("_l"))
    return last.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in rest])


def disruptions_by_day_part_stream(lines: DataFrame) -> DataFrame:
    """Running count of late or cancelled cleaned rows per day part."""
    clean = clean_flights(lines)
    return clean.filter(disrupted()).groupBy("day_part").agg(F.count(F.lit(1)).alias("count_of_delays_and_cancellations"))


def airline_delay_stream(lines: DataFrame, airlines: DataFrame) -> DataFrame:
    """Running flights and mean departure delay per known airline (airlines are static)."""
    clean = clean_flights(lines)
    known = clean.join(airlines.select(F.col("iata").alias("airline")), "airline", "inner")
    return known.groupBy(F.col("airline").alias("iata")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("departure_delay").alias("average_delay")
    )


def daily_counts_with_watermark(lines: DataFrame, lateness: str = "45 days") -> DataFrame:
    """Flights per airport and flight date; rows whose date is older than the latest
    date seen minus ``lateness`` are dropped as too late."""
    clean = clean_flights(lines).filter(F.col("flight_date").isNotNull())
    timed = clean.withColumn("_event", F.col("flight_date").cast("timestamp")).withWatermark("_event", lateness)
    return timed.groupBy("origin_airport", "_event").agg(F.count(F.lit(1)).alias("n_flights")).select(
        "origin_airport", F.to_date("_event").alias("flight_date"), "n_flights"
    )


def aircraft_positions_stream(facts: DataFrame) -> DataFrame:
    """Where each aircraft is after its last flight so far; the state is that flight alone.

    The last flight has the latest date, then the highest departure hour, then
    sorts last, so repeated and late lines never move an aircraft back.  A
    cancelled flight leaves it at the origin, and a diverted one at no known airport.
    """
    order = ["flight_date", "departure_hour", "flight_number", "origin_airport", "destination_airport", "cancelled", "diverted"]
    last = facts.groupBy("tail_number").agg(F.max(F.struct(*order)).alias("f"))
    airport = F.when(F.col("f.cancelled"), F.col("f.origin_airport")).when(~F.col("f.diverted"), F.col("f.destination_airport"))
    return last.select("tail_number", airport.alias("airport"), "f.flight_date", "f.departure_hour")


def file_loader(
    spark: SparkSession,
    lines: DataFrame,
    airport_feed: DataFrame,
    carrier_feed: DataFrame,
    cities: DataFrame | None,
    ledger: DataFrame,
    wh: Warehouse,
):
    """A ``foreachBatch`` function that loads each micro-batch of landing-manifest rows.

    New files (names already in ``ledger`` skipped) are cleansed, promoted and
    published with their names, under the id after the last committed one.  Of
    files that share a name the path that sorts first counts, whenever it
    arrives: a copy that sorts later than one already loaded is left out, and an
    earlier one is loaded too and takes its place when the tables are read by
    ``current_rows``.  A replayed epoch finds no new file and does nothing, and a query
    that starts anew over an existing warehouse goes on behind its batches.
    """

    def load(manifest: DataFrame, epoch_id: int) -> None:
        known = wh.committed_files().groupBy("file_name").agg(F.min("path").alias("_known"))
        new = select_new_files(manifest, ledger).join(known, "file_name", "left")
        new = new.where(F.col("_known").isNull() | (F.col("path") < F.col("_known"))).select("file_name", "path")
        files = [tuple(r) for r in new.collect()]  # the files of one micro-batch
        if not files:
            return
        raw = lines.where(F.col(SOURCE_FILE).isin([path for _, path in files]))
        ld = FlightLoad(raw, airport_feed, carrier_feed, cities)
        from tarmac.plans.loads import commit_batch

        commit_batch(ld, wh, max(wh.batches(), default=0) + 1, spark.createDataFrame(files, "file_name string, path string"))

    return load


def stream_files(
    spark: SparkSession,
    manifest_path: str,
    manifest_schema: StructType,
    load,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the file loader over the landing manifest stream until it is drained."""
    reader = spark.readStream.schema(manifest_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    manifest = reader.parquet(manifest_path)
    q = manifest.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load).trigger(availableNow=True).start()
    q.awaitTermination()


def current_rows(wh: Warehouse, table: str) -> DataFrame:
    """Rows of a table without those from copies of a file that another copy replaced."""
    first = wh.committed_files().groupBy("file_name").agg(F.min("path").alias(SOURCE_FILE))
    return wh.read(table).join(first, SOURCE_FILE, "left_semi")


def final_facts(wh: Warehouse) -> DataFrame:
    return current_rows(wh, "facts").select(*FACT_COLUMNS)
