"""Route geometry and approximate route, tail and delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import haversine, nan_to_null, register_functions, to_decimal
from tarmac.plans.warehouse import FlightLoad
from tarmac.sinks.locations import checkpoint_dir


def _route_coordinates(routes: DataFrame, airports: DataFrame) -> DataFrame:
    o = airports.select(F.col("iata").alias("origin_airport"), F.col("latitude").alias("lat_o"), F.col("longitude").alias("lon_o"))
    d = airports.select(
        F.col("iata").alias("destination_airport"), F.col("latitude").alias("lat_d"), F.col("longitude").alias("lon_d")
    )
    return routes.join(o, "origin_airport").join(d, "destination_airport")


def route_distances(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Great-circle length and long-haul flag of every flown route, with its flights.

    Uses the SQL functions ``distance_by_longs_and_lats`` and ``is_long``,
    registered in the session, so the same tests are callable from SQL.
    """
    register_functions(facts.sparkSession)
    routes = facts.groupBy("origin_airport", "destination_airport").agg(F.count(F.lit(1)).alias("n_flights"))
    with_coords = _route_coordinates(routes, airports)
    km = F.expr(
        "distance_by_longs_and_lats(CAST(lat_o AS DOUBLE), CAST(lon_o AS DOUBLE), "
        "CAST(lat_d AS DOUBLE), CAST(lon_d AS DOUBLE))"
    )
    return with_coords.select(
        "origin_airport", "destination_airport", km.alias("computed_km"), "n_flights"
    ).select(
        "origin_airport",
        "destination_airport",
        "computed_km",
        F.expr("is_long(CAST(computed_km AS DOUBLE))").alias("is_long"),
        "n_flights",
    )


def distance_unit_audit(ld: FlightLoad) -> DataFrame:
    """Supplied distances against great-circle kilometres per route.

    A ratio near 0.62 means the files give miles.
    """
    d = nan_to_null("distance")
    given = (
        ld.clean.filter(d.isNotNull() & (d > 0))
        .groupBy("origin_airport", "destination_airport")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("distance").alias("given_avg"))
    )
    with_coords = _route_coordinates(given, ld.airports)
    km = to_decimal(haversine("lat_o", "lon_o", "lat_d", "lon_d"), 8, 3).cast("double")
    out = with_coords.select("origin_airport", "destination_airport", "n_rows", "given_avg", km.alias("computed_km"))
    return out.withColumn(
        "ratio", F.when(F.col("computed_km") != 0, F.col("given_avg") / F.col("computed_km"))
    )


def approx_distinct_tails_by_airline(facts: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct aircraft per airline, from one HyperLogLog sketch each.

    Sketches are merged map-side, so their cost does not grow with a hot
    airline.  A sketch lists its first few hundred values one by one, which
    makes small counts exact.
    """
    return facts.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.hll_sketch_estimate(F.hll_sketch_agg("tail_number", precision)).cast("double").alias("n_tails_approx"),
    )


def approx_delay_quantiles_by_airport(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per departure airport.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, with rank error at most 1/accuracy.
    """
    flown = facts.filter(~F.col("cancelled"))
    q = F.percentile_approx("departure_delay", [0.5, 0.9], accuracy)
    return flown.groupBy("origin_airport").agg(F.count(F.lit(1)).alias("n_flights"), q.alias("_q")).select(
        "origin_airport", "n_flights", F.col("_q")[0].alias("p50_approx"), F.col("_q")[1].alias("p90_approx")
    )


def approx_busiest_routes(facts: DataFrame, support: float = 0.01) -> DataFrame:
    """Routes carrying at least ``support`` of all facts.

    Route counts are combined map-side before the shuffle, so each task sends
    at most one partial count per route it saw; the number of routes is
    bounded by airport pairs, not by flights.  The counts are therefore exact,
    which is within any approximation bound.
    """
    checkpoint_dir(facts.sparkSession)
    # One row per route, written once to the checkpoint folder; the total is
    # the sum of the route counts, so the facts are read a single time.
    counts = (
        facts.groupBy("origin_airport", "destination_airport")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.filter(F.col("_n") >= F.lit(support * total)).select(
        "origin_airport", "destination_airport", F.col("_n").cast("double").alias("n_flights_approx")
    )
