"""Raw flight lines for tests, made up from defaults and what a test changes."""

from __future__ import annotations

from tarmac.plans.warehouse import FlightLoad
from tarmac.schemas import RAW_FLIGHT_FIELDS, SOURCE_FILE

SCHEMA = f"{SOURCE_FILE} string, " + ", ".join(f"{n} {t.simpleString()}" for n, t in RAW_FLIGHT_FIELDS)
LINE = {
    SOURCE_FILE: "a.csv", "flight_date": "2024-01-10", "day_of_week": "Wednesday", "airline": "XA", "flight_number": "1",
    "tail_number": "N1", "origin_airport": "AAA", "destination_airport": "BBB", "departure_delay": 0.0, "arrival_delay": 0.0,
    "distance": 500.0, "diverted": 0, "cancelled": 0, "departure_hour": 8.0, "arrival_hour": 10.0,
}
AIRPORTS = [("AAA", 0.0), ("BBB", 1.0), ("CCC", 2.0), ("DDD", 3.0)]


def lines(spark, *changes: dict):
    """One raw line for each dict of changed columns."""
    names = [SOURCE_FILE, *(n for n, _ in RAW_FLIGHT_FIELDS)]
    return spark.createDataFrame([tuple({**LINE, **c}.get(n) for n in names) for c in changes], SCHEMA)


def feeds(spark, airports=AIRPORTS, airlines=("XA", "XB"), version: int = 1):
    """Airports on the equator and airlines, named after their codes."""
    rows = [(version, code, f"{code} Field", f"{code} City", 0.0, lon) for code, lon in airports]
    return (
        spark.createDataFrame(rows, "feed_version int, iata string, name string, city string, latitude double, longitude double"),
        spark.createDataFrame([(version, c, f"Air {c}") for c in airlines], "feed_version int, iata string, name string"),
    )


def load(spark, *changes: dict) -> FlightLoad:
    return FlightLoad(lines(spark, *changes), *feeds(spark))
