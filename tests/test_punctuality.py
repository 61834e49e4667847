"""On-time shares, turnarounds and number parsing on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import to_int
from tarmac.plans import reports
from tarmac.plans.routes import approx_distinct_tails_by_airline

FACTS = (
    "tail_number string, airline string, flight_date date, origin_airport string, destination_airport string, "
    "departure_hour int, arrival_hour int, arrival_delay int, cancelled boolean, diverted boolean"
)
DAY = dt.date(2024, 1, 31)


def test_on_time_share_counts_flown_flights_only(spark):
    rows = [
        ("T", "AA", DAY, "X", "Y", 1, 2, 15, False, False),
        ("T", "AA", DAY, "X", "Y", 1, 2, 16, False, False),
        ("T", "AA", DAY, "X", "Y", 1, 2, -5, False, False),
        ("T", "AA", DAY, "X", "Y", 1, None, 0, True, False),
        ("T", "AA", DAY, "X", "Y", 1, None, 0, False, True),
    ]
    (row,) = reports.airline_on_time_share(spark.createDataFrame(rows, FACTS)).collect()
    assert (row.airline, row.month, row.n_flown, row.n_on_time) == ("AA", dt.date(2024, 1, 1), 3, 2)
    assert row.on_time_share == pytest.approx(2 / 3)


def test_turnarounds_cross_midnight_and_skip_earlier_departures(spark):
    rows = [
        ("T", "AA", DAY, "X", "Y", 22, 3, 0, False, False),  # lands on the next day
        ("T", "AA", DAY + dt.timedelta(1), "Y", "X", 2, 4, 0, False, False),  # too early
        ("T", "AA", DAY + dt.timedelta(1), "Y", "Z", 7, 9, 0, False, True),
        ("T", "AA", DAY + dt.timedelta(1), "Y", "Z", 7, 9, 0, False, True),  # a repeat changes nothing
        ("T", "AA", DAY + dt.timedelta(1), "Y", "Z", 5, None, 0, True, False),  # never left
    ]
    (row,) = reports.tail_turnaround_times(spark.createDataFrame(rows, FACTS)).collect()
    assert tuple(row) == ("T", "Y", 1, 4, 4.0)


@pytest.mark.parametrize(
    ("text", "number"), [("12D", None), ("12F", None), ("12A", None), (" 77", 77), ("12.0", 12), ("1e3", 1000), ("", None)]
)
def test_numbers_with_a_type_suffix_are_no_numbers(spark, text, number):
    frame = spark.createDataFrame([(text,)], "x string")
    assert frame.select(to_int(F.col("x"), text=True)).first()[0] == number


def test_few_aircraft_are_counted_exactly(spark):
    facts = spark.range(1000).select(F.lit("AA").alias("airline"), (F.col("id") % 100).cast("string").alias("tail_number"))
    assert approx_distinct_tails_by_airline(facts).first().n_tails_approx == 100
