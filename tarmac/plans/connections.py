"""One-stop connections between airports without a direct flight."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Latest hour of a day.
LAST_HOUR = 24
#: Days whose flights are multiplied at once.
DAYS = 32
PAIRS = "origin_airport string, hub string, destination_airport string, n long"


def _connect(least: int, most: int):
    """Connections at one hub: for each pair of airports, the product of their arrivals and departures, hour by hour."""
    width = LAST_HOUR + 1 + most

    def side(rows: pa.Table, leaves: bool) -> tuple[pa.Array, list[np.ndarray]]:
        """The airports on one side of the hub, and for each row its airport, day, hour and count."""
        own = rows.filter(pc.equal(rows["leaves"], leaves))
        airports = own["airport"].combine_chunks().dictionary_encode()
        hour = own["hour"].fill_null(-most - 1).to_numpy()
        known = (hour >= -most) & (hour <= LAST_HOUR) & own["day"].is_valid().to_numpy()
        day = own["day"].cast(pa.int32()).fill_null(0).to_numpy()
        columns = [airports.indices.to_numpy(), day, hour + most, own["n"].to_numpy()]
        return airports.dictionary, [c[known] for c in columns]

    def connect(rows: pa.Table) -> pa.Table:
        hub = rows["hub"][0].as_py()
        (origins, arrivals), (targets, departures) = side(rows, False), side(rows, True)
        total = np.zeros((len(origins), len(targets)))
        for block in np.intersect1d(arrivals[1] // DAYS, departures[1] // DAYS):
            first, second = (np.zeros((len(names), DAYS, width)) for names in (origins, targets))
            airport, day, hour, n = (c[arrivals[1] // DAYS == block] for c in arrivals)
            first[airport, day % DAYS, hour] = n
            airport, day, hour, n = (c[departures[1] // DAYS == block] for c in departures)
            for wait in range(least, most + 1):
                met = hour >= wait
                np.add.at(second, (airport[met], day[met] % DAYS, hour[met] - wait), n[met])
            total += first.reshape(len(origins), -1) @ second.reshape(len(targets), -1).T
        ends = [np.array(names.to_pylist(), object) for names in (origins, targets)]
        total[(ends[0][:, None] == ends[1]) | (ends[0] == hub)[:, None] | (ends[1] == hub)] = 0
        a, b = np.nonzero(total)
        # Flights from the hub itself follow as direct ones, which have no hub.
        here = pa.scalar(hub, pa.string())
        columns = [
            pa.concat_arrays([origins.take(pa.array(a)), pa.repeat(here, len(targets))]),
            pa.concat_arrays([pa.repeat(here, len(a)), pa.nulls(len(targets), pa.string())]),
            pa.concat_arrays([targets.take(pa.array(b)), targets]),
            pa.array(np.append(total[a, b], np.zeros(len(targets))).astype(np.int64)),
        ]
        return pa.table(columns, names=["origin_airport", "hub", "destination_airport", "n"])

    return connect


def one_stop_connections(flights: DataFrame, least: int = 1, most: int = 4) -> DataFrame:
    """Connections of two flown flights with ``least`` to ``most`` hours at the hub, for pairs nobody flies directly.

    Flights are first counted by hub, airport, day and hour.  The counts of a
    hub and year, which more flights don't add to without end, are then
    multiplied as matrices, so the pairs of flights are never listed.  Among
    equally good hubs the code that sorts first is best.
    """
    overnight = F.when(F.col("arrival_hour") < F.col("departure_hour"), 1).otherwise(0)
    arrives = (F.col("destination_airport"), F.lit(False), F.col("origin_airport"), F.date_add("flight_date", overnight), F.col("arrival_hour"))
    leaves = (F.col("origin_airport"), F.lit(True), F.col("destination_airport"), F.col("flight_date"), F.col("departure_hour"))
    names = ["hub", "leaves", "airport", "day", "hour"]
    ends = F.array(*(F.struct(*(c.alias(n) for c, n in zip(end, names, strict=True))) for end in (arrives, leaves)))
    counts = flights.where("not cancelled and not diverted").select(F.inline(ends)).groupBy(*names).agg(F.count("*").alias("n"))
    per_year = counts.groupBy("hub", F.year("day").alias("year")).applyInArrow(_connect(least, most), PAIRS)
    pair = ["origin_airport", "destination_airport"]
    per_hub = per_year.groupBy(*pair, "hub").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("hub").isNotNull(), F.struct((-F.col("n")).alias("least"), "hub")))
    return (
        per_hub.groupBy(*pair)
        .agg(F.sum("n").alias("n_connections"), F.count("hub").alias("n_hubs"), F.count("*").alias("_all"), best.alias("b"))
        .where("n_hubs = _all")
        .select(*pair, "n_connections", "n_hubs", F.col("b.hub").alias("best_hub"), (-F.col("b.least")).alias("best_hub_connections"))
    )
