"""What later deliveries of files changed: current records and restated months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schemas import FACT_COLUMNS, SOURCE_FILE

FLIGHT_KEY = ["flight_date", "airline", "flight_number", "origin_airport", "destination_airport"]


def current_flight_records(facts: DataFrame, files: DataFrame) -> DataFrame:
    """One fact per flight, from the file delivered last, with ``source_file`` and ``n_reports``.

    Files missing from ``files`` count as oldest; at equal times the path that
    sorts last wins, and within a file the fact that sorts first.  All facts of a
    flight are brought together once, and both steps work on them there.
    """
    rest = [c for c in FACT_COLUMNS if c not in FLIGHT_KEY]  # what facts of one flight can differ in
    times = files.select(F.col("path").alias(SOURCE_FILE), F.col("modified_at").alias("_at"))
    dealt = facts.select(*FACT_COLUMNS, SOURCE_FILE).join(times, SOURCE_FILE, "left").repartition(*FLIGHT_KEY)
    per_file = dealt.groupBy(*FLIGHT_KEY, "_at", SOURCE_FILE).agg(F.min(F.struct(*rest)).alias("_fact"), F.count("*").alias("_n"))
    latest = per_file.groupBy(*FLIGHT_KEY).agg(
        F.max(F.struct("_at", SOURCE_FILE, "_fact")).alias("_last"), F.sum("_n").alias("n_reports")
    )
    columns = [F.col(c if c in FLIGHT_KEY else f"_last._fact.{c}") for c in FACT_COLUMNS]
    return latest.select(*columns, f"_last.{SOURCE_FILE}", "n_reports")


def flight_month() -> Column:
    """First day of the month of ``flight_date``."""
    return F.trunc("flight_date", "month")


def arrival_months(files: DataFrame) -> DataFrame:
    """``file_name``, ``path`` and ``reported_month`` (in UTC) of the path that sorts first under each name."""
    kept = files.groupBy("file_name").agg(F.min(F.struct("path", "modified_at")).alias("_f"))
    arrived = F.to_utc_timestamp("_f.modified_at", F.current_timezone())
    return kept.select("file_name", F.col("_f.path").alias("path"), F.trunc(arrived, "month").alias("reported_month"))


def delivery_batches(files: DataFrame) -> DataFrame:
    """Each file with the batch of the month it arrived in, such as 202401."""
    month = F.col("reported_month")
    return arrival_months(files).select("file_name", "path", (F.year(month) * 100 + F.month(month)).cast("long").alias("batch_id"))


def monthly_restatements(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Flights of each month by the month in which their file arrived, with running totals.

    Of files that share a base name only the path that sorts first counts, so
    resent copies add nothing.  Months are in UTC.
    """
    kept = arrival_months(files).select(F.col("path").alias(SOURCE_FILE), "reported_month")
    per_file = facts.groupBy(SOURCE_FILE, flight_month().alias("flight_month")).agg(
        F.count("*").alias("_n"), F.count_if("cancelled").alias("_cancelled")
    )
    months = per_file.join(kept, SOURCE_FILE).groupBy("flight_month", "reported_month").agg(
        F.sum("_n").alias("new_flights"), F.sum("_cancelled").alias("_cancelled")
    )
    so_far = Window.partitionBy("flight_month").orderBy("reported_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.withColumn("total_flights", F.sum("new_flights").over(so_far))
        .withColumn("total_cancelled", F.sum("_cancelled").over(so_far))
        .withColumn("cancelled_share", F.col("total_cancelled") / F.col("total_flights"))
        .drop("_cancelled")
    )
