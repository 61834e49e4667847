"""Reports over seven made-up lines, with every value worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from tarmac.plans import cascades, reports
from tests.lines import feeds, load


def _rows(df, *columns: str) -> set[tuple]:
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def ld(spark):
    first = {"departure_delay": 5.0}
    return load(
        spark,
        first,
        first,
        {"tail_number": "N2", "destination_airport": "CCC", "flight_date": "2024-01-12", "departure_hour": 13.0, "cancelled": 1, "cancellation_reason": "B"},
        {"airline": "XB", "tail_number": "N3", "flight_date": "2024-01-20", "departure_delay": -2.0},
        {"airline": "XB", "tail_number": "N3", "flight_date": "2024-01-20", "departure_delay": 30.0, "departure_hour": 20.0, "origin_airport": "BBB", "destination_airport": "AAA"},
        {"airline": "XZ", "destination_airport": "QQQ"},
        {"source_file": "b.csv", "airline": "XZ", "departure_hour": None},
    )


def test_hours_and_shares_by_airport(ld):
    hours = _rows(reports.departure_hour_profile(ld.facts), "origin_airport", "departure_hour", "n_flights", "late_flights")
    assert hours == {("AAA", 8, 3, 2), ("AAA", 13, 1, 0), ("BBB", 20, 1, 1)}
    shares = _rows(reports.airline_share_by_airport(ld.facts), "origin_airport", "airline", "n_flights", "share", "position")
    assert shares == {("AAA", "XA", 3, 0.75, 1), ("AAA", "XB", 1, 0.25, 2), ("BBB", "XB", 1, 1.0, 1)}


def test_trailing_week_of_cancellations(ld):
    columns = ["origin_airport", "flight_date", "day_flights", "window_flights", "window_cancelled"]
    day = lambda d: dt.date(2024, 1, d)
    assert _rows(reports.rolling_cancellation_rate(ld.facts), *columns) == {
        ("AAA", day(10), 2, 2, 0), ("AAA", day(12), 1, 3, 1), ("AAA", day(20), 1, 1, 0), ("BBB", day(20), 1, 1, 0),
    }


def test_disruptions_by_airline_and_day_part(ld):
    assert _rows(reports.disruption_rollup(ld.facts), "level", "airline", "day_part", "n_flights", "disrupted") == {
        (0, "XA", "Morning", 2, 2), (0, "XA", "Afternoon", 1, 1), (0, "XB", "Morning", 1, 0), (0, "XB", "Evening", 1, 1),
        (1, "XA", None, 3, 3), (1, "XB", None, 2, 1), (2, None, None, 5, 4),
    }
    parts = ["airline", "night", "morning", "afternoon", "evening", "total"]
    assert _rows(reports.airline_day_part_pivot(ld.facts), *parts) == {("XA", 0, 2, 1, 0, 3), ("XB", 0, 0, 0, 1, 1)}


def test_aircraft_and_reasons_by_airline(ld):
    tails = _rows(reports.busiest_tails_per_airline(ld.facts), "airline", "tail_number", "n_flights", "position")
    assert tails == {("XA", "N1", 2, 1), ("XA", "N2", 1, 2), ("XB", "N3", 2, 1)}
    assert _rows(reports.busiest_tails_per_airline(ld.facts, 1), "tail_number") == {("N1",), ("N3",)}
    reasons = reports.cancellation_reasons_by_airline(ld.facts)
    assert _rows(reasons, "airline", "cancellation_reason", "n_cancelled", "share") == {("XA", "B", 1, 1.0)}


def test_codes_that_the_dimensions_do_not_know(ld):
    assert _rows(reports.unknown_code_summary(ld), "kind", "code", "n_uses") == {("airport", "QQQ", 1), ("airline", "XZ", 1)}
    assert _rows(reports.audit_reference_keys(ld), "constraint_name", "n_violations") == {
        ("airports_pk", 0), ("airlines_pk", 0), ("flights_origin_fk", 0), ("flights_destination_fk", 1), ("flights_airline_fk", 1),
    }


def test_rejects_by_reason(spark, ld):
    cities = spark.createDataFrame([(k, f"{c} City") for k, c in enumerate(["AAA", "BBB", "CCC"])], "id long, name string")
    found = {tuple(r)[-2:] for r in reports.reject_statistics(replace(ld, cities=cities)).collect()}
    assert found == {("destination airport not found", 1), ("city not found in cities table", 1)}


def test_cascades_count_and_rewrite_the_facts_that_use_a_code(spark, ld):
    day = dt.date(2024, 1, 1)
    changes = [(1, "CCC", None, day), (2, "BBB", "AAA", day), (3, "AAA", "EEE", day), (4, "EEE", "FFF", day), (5, "ZZZ", "YYY", day)]
    changes = spark.createDataFrame(changes, "change_id long, old_iata string, new_iata string, effective_date date")
    removed, airports, facts = cascades.remove_airports(ld.airports, ld.facts, changes)
    assert _rows(removed, "iata", "in_dimension", "facts_removed") == {("CCC", True, 1)}
    assert airports.count() == 3 and facts.count() == 4
    renamed, airports, facts = cascades.rename_airports(ld.airports, ld.facts, changes)
    assert _rows(renamed, "change_id", "status", "fields_rewritten") == {
        (2, "collision", 0), (3, "applied", 5), (4, "applied", 5), (5, "unknown code", 0),
    }
    assert {r.iata for r in airports.collect()} == {"FFF", "BBB", "CCC", "DDD"}
    assert {r.origin_airport for r in facts.collect()} == {"FFF", "BBB"}


def test_repeated_lines_count_within_a_file(ld):
    found = _rows(reports.repeated_lines_by_file(ld.raw), "source_file", "n_lines", "n_distinct", "n_repeated")
    assert found == {("a.csv", 6, 5, 1), ("b.csv", 1, 1, 0)}


def test_conflicting_feeds(spark):
    airports = feeds(spark)[0].union(feeds(spark, [("AAA", 9.0), ("BBB", 1.0)], version=2)[0])
    assert _rows(reports.airport_feed_conflicts(airports), "iata") == {("AAA",)}
    airlines = spark.createDataFrame([("XA", "Same"), ("XB", "Same"), ("XC", "Other")], "iata string, name string")
    assert _rows(reports.carrier_name_collisions(airlines), "name") == {("Same",)}
