"""Referential loading: column contracts, insert-if-absent dimensions,
reference resolution, quarantines, key audits and cascades.

All of it is DataFrame logic, since Parquet tables enforce no keys or NOT
NULL constraints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import first_failure, impute_distance, is_long_haul, nan_to_null, to_decimal
from tarmac.schemas import (
    CANCELLATION_REASON_MAX_LENGTH,
    DISTANCE_LIMIT,
    DISTANCE_SCALE,
    FACT_NOT_NULL,
    REASON_AIRLINE,
    REASON_CITY_NOT_FOUND,
    REASON_DESTINATION,
    REASON_ORIGIN,
)

REJECT_REASON = "reject_reason"


def fact_contract_rules() -> list[tuple[Column, str]]:
    """The fact table's column rules as (failure condition, reason), in check order."""
    rules = [(F.col(c).isNull(), f"{c} is null") for c in FACT_NOT_NULL]
    rules.append(
        (
            F.coalesce(F.length("cancellation_reason") > CANCELLATION_REASON_MAX_LENGTH, F.lit(False)),
            "cancellation_reason too long",
        )
    )
    # |round(d, 3)| >= limit exactly when |d| >= limit - 0.0005 (half-up), which
    # avoids a decimal rounding per row.
    edge = DISTANCE_LIMIT - 0.5 * 10 ** (-DISTANCE_SCALE)
    rules.append((F.coalesce(F.abs(nan_to_null("distance")) >= edge, F.lit(False)), "distance out of range"))
    return rules


def enforce_contract(df: DataFrame, rules: Sequence[tuple[Column, str]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejects); rejects carry the first failing rule as ``reject_reason``."""
    tagged = df.withColumn(REJECT_REASON, first_failure(rules or fact_contract_rules()))
    valid = tagged.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    rejects = tagged.filter(F.col(REJECT_REASON).isNotNull())
    return valid, rejects


def pick_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    Written as ``min(struct(...))`` so it aggregates partially on the map
    side; a key held by many rows never gathers them in one place.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    picked = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{f}").alias(f) for f in fields])


def insert_if_absent(
    target: DataFrame | None,
    incoming: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target``, one per key.

    Existing target rows never change; among several incoming rows for a new
    key the one sorting first by ``order`` is taken.  Returns only the added
    rows, so a caller can publish them as a batch's dimension delta.
    """
    fresh = pick_per_key(incoming, key, order, payload)
    if target is not None:
        fresh = fresh.join(target.select(key), key, "left_anti")
    return fresh


def valid_airport_rows(feed: DataFrame, width: int = 3, limit: float = 10000.0) -> DataFrame:
    """Airport feed rows that fit the dimension's column rules."""
    cond = (
        F.col("iata").isNotNull()
        & (F.length("iata") <= width)
        & F.col("name").isNotNull()
        & F.col("city").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.abs("latitude") < limit)
        & (F.abs("longitude") < limit)
    )
    return feed.filter(cond)


def valid_airline_rows(feed: DataFrame, width: int = 2) -> DataFrame:
    """Carrier feed rows that fit the dimension's column rules."""
    return feed.filter(F.col("iata").isNotNull() & (F.length("iata") <= width) & F.col("name").isNotNull())


def merge_airport_feed(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Insert-if-absent merge of every feed version, in version order.

    Applying versions one after another from ``target`` is the same as
    taking, for each new code, its valid row from the earliest version, ties
    broken by name, city, latitude, longitude.  Returns the added rows with
    coordinates as ``decimal(10,6)`` and ``first_version``.
    """
    added = insert_if_absent(
        target,
        valid_airport_rows(feed),
        "iata",
        ["feed_version", "name", "city", "latitude", "longitude"],
        [],
    )
    return added.select(
        "iata",
        "name",
        "city",
        to_decimal("latitude", 10, 6).alias("latitude"),
        to_decimal("longitude", 10, 6).alias("longitude"),
        F.col("feed_version").alias("first_version"),
    )


def merge_airline_feed(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Insert-if-absent merge of every carrier feed version, in version order."""
    added = insert_if_absent(target, valid_airline_rows(feed), "iata", ["feed_version", "name"], [])
    return added.select("iata", "name", F.col("feed_version").alias("first_version"))


def attach_references(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Left-join flights to airports (as origin and destination) and airlines.

    Adds both coordinate pairs and ``reject_reason``: the first of origin,
    destination, airline that is unknown, or NULL when all resolve.  The
    dimensions must hold each key once (merged dimensions do), so no flight
    is multiplied; facts and quarantine are then two filters of one join.
    """
    origin = airports.select(
        F.col("iata").alias("_o"), F.col("latitude").alias("_olat"), F.col("longitude").alias("_olon")
    )
    dest = airports.select(
        F.col("iata").alias("_d"), F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon")
    )
    carriers = airlines.select(F.col("iata").alias("_a"))
    joined = (
        flights.join(origin, flights["origin_airport"] == origin["_o"], "left")
        .join(dest, F.col("destination_airport") == dest["_d"], "left")
        .join(carriers, F.col("airline") == carriers["_a"], "left")
    )
    reason = first_failure(
        [
            (F.col("_o").isNull(), REASON_ORIGIN),
            (F.col("_d").isNull(), REASON_DESTINATION),
            (F.col("_a").isNull(), REASON_AIRLINE),
        ]
    )
    return joined.withColumn(REJECT_REASON, reason).drop("_o", "_d", "_a")


_COORDS = ["_olat", "_olon", "_dlat", "_dlon"]


def promote_resolved(resolved: DataFrame, scale: int = DISTANCE_SCALE) -> DataFrame:
    """Facts from attached rows: all references known; distance imputed from the
    coordinates when missing; final long-haul flag from the rounded distance.

    Adds ``_imputed`` (the supplied distance was NULL or NaN).
    """
    dist = impute_distance("distance", *_COORDS, scale=scale)
    return (
        resolved.filter(F.col(REJECT_REASON).isNull())
        .withColumn("_imputed", nan_to_null("distance").isNull())
        .withColumn("distance", dist)
        .withColumn("is_long_haul", is_long_haul("distance"))
        .drop(*_COORDS, REJECT_REASON)
    )


def resolve_references(
    flights: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    scale: int = DISTANCE_SCALE,
) -> DataFrame:
    """Flights whose origin, destination and airline are all known, as facts."""
    return promote_resolved(attach_references(flights, airports, airlines), scale)


def quarantine_airports(airports: DataFrame, cities: DataFrame, city_col: str = "name") -> DataFrame:
    """Airports whose city matches no city name exactly; NULL matches nothing."""
    names = cities.select(F.col(city_col).alias("_city")).filter(F.col("_city").isNotNull()).distinct()
    return (
        airports.join(names, airports["city"] == names["_city"], "left_anti")
        .select("iata", "name", "city")
        .withColumn(REJECT_REASON, F.lit(REASON_CITY_NOT_FOUND))
    )


def quarantine_flights(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights with an unknown origin, destination or airline, one row each, with the first reason.

    Each dimension is reduced to its distinct keys first, so duplicated keys
    in a staged dimension never multiply a flight.
    """
    ap = airports.select("iata").distinct().withColumn("latitude", F.lit(None)).withColumn("longitude", F.lit(None))
    al = airlines.select("iata").distinct()
    return (
        attach_references(flights, ap, al)
        .filter(F.col(REJECT_REASON).isNotNull())
        .drop(*_COORDS)
    )


def check_keys(
    spark,
    primary: Mapping[str, tuple[DataFrame, str]],
    foreign: Mapping[str, tuple[DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """Count key violations.

    ``primary`` maps a constraint name to (table, key): it counts distinct key
    values that are NULL or appear on more than one row.  ``foreign`` maps a
    name to (table, column, referenced table, referenced key): it counts rows
    whose value matches no referenced key.  A NULL reference counts as a
    violation, as a NOT NULL foreign key would reject it.
    """
    parts = []
    for name, (table, key) in primary.items():
        per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        bad = per_key.filter(F.col(key).isNull() | (F.col("_n") > 1))
        parts.append(bad.agg(F.count(F.lit(1)).alias("n_violations")).select(F.lit(name).alias("constraint_name"), "n_violations"))
    for name, (table, column, ref, ref_key) in foreign.items():
        keys = ref.select(F.col(ref_key).alias("_rk")).filter(F.col("_rk").isNotNull()).distinct()
        bad = table.join(keys, table[column] == keys["_rk"], "left_anti")
        parts.append(bad.agg(F.count(F.lit(1)).alias("n_violations")).select(F.lit(name).alias("constraint_name"), "n_violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(
    dim: DataFrame, facts: DataFrame, removed: DataFrame, key: str, fk_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Remove dimension rows whose key is in ``removed`` and every fact that
    references one of them through any of ``fk_cols``."""
    gone = removed.select(F.col(key).alias("_gone")).filter(F.col("_gone").isNotNull()).distinct()
    new_dim = dim.join(gone, dim[key] == gone["_gone"], "left_anti")
    new_facts = facts
    for c in fk_cols:
        new_facts = new_facts.join(gone, new_facts[c] == gone["_gone"], "left_anti")
    return new_dim, new_facts


def cascade_update(
    dim: DataFrame, facts: DataFrame, mapping: DataFrame, key: str, fk_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Rewrite keys through ``mapping`` (old_key, new_key) in the dimension and in
    every referencing fact column.  The mapping must be collision-free; a
    caller resolves conflicts first."""
    m = mapping.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    new_dim = (
        dim.join(m, dim[key] == m["_old"], "left")
        .withColumn(key, F.coalesce(F.col("_new"), F.col(key)))
        .drop("_old", "_new")
    )
    new_facts = facts
    for c in fk_cols:
        mc = m.select(F.col("_old").alias(f"_old_{c}"), F.col("_new").alias(f"_new_{c}"))
        new_facts = (
            new_facts.join(mc, new_facts[c] == mc[f"_old_{c}"], "left")
            .withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
            .drop(f"_old_{c}", f"_new_{c}")
        )
    return new_dim, new_facts


__all__ = [
    "REJECT_REASON",
    "cascade_delete",
    "cascade_update",
    "check_keys",
    "enforce_contract",
    "fact_contract_rules",
    "insert_if_absent",
    "merge_airline_feed",
    "merge_airport_feed",
    "attach_references",
    "promote_resolved",
    "pick_per_key",
    "quarantine_airports",
    "quarantine_flights",
    "resolve_references",
]
