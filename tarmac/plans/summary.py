"""A stored summary per airline and month that follows new batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.deliveries import flight_month
from tarmac.sinks.warehouse import BATCH, Split, Warehouse

SUMMARY = "monthly_summary"


def summarise(facts: DataFrame) -> DataFrame:
    """Flights, cancellations, aircraft and mean delay per airline and month, and the last batch with a fact for the row."""
    return facts.groupBy("airline", flight_month().alias("month")).agg(
        F.count("*").alias("n_flights"),
        F.count_if("cancelled").alias("n_cancelled"),
        F.count_distinct("tail_number").alias("n_aircraft"),
        F.avg("departure_delay").alias("average_delay"),
        F.max(BATCH).alias(BATCH),
    )


def refresh_summary(wh: Warehouse, batch_id: int) -> None:
    """Bring the stored summary up to date with the facts of all batches up to ``batch_id``.

    Only months with a fact of that batch, or of one not yet counted, are made
    anew, from the facts of these months; the others keep their files.  Readers see all of it
    at once.  Refreshing again with the same batch leaves the same rows.
    """
    stored = {b for e in wh.entries(SUMMARY) for b in e.batches}
    new = [b for b in wh.batches() if b <= batch_id and (b not in stored or b == batch_id)]
    facts = wh.read("facts").where(F.col(BATCH) <= batch_id)
    months = [r.month for r in facts.where(F.col(BATCH).isin(new)).select(flight_month().alias("month")).distinct().collect()]
    if not months:
        return
    rows = summarise(facts.where(flight_month().isin(months)))
    old = [e for e in wh.entries(SUMMARY) if e.folder.rpartition("=")[2] in {str(m) for m in months}]
    known = tuple(b for b in wh.batches() if b <= batch_id)
    wh.change({}, split={SUMMARY: Split(rows, F.col("month"), {m: known for m in months})}, dropped=old)


def read_summary(wh: Warehouse, batch_id: int) -> DataFrame:
    """The stored rows, ``refreshed`` where ``batch_id`` brought a fact."""
    return wh.read(SUMMARY).withColumn("refreshed", F.col(BATCH) == batch_id).drop(BATCH)
