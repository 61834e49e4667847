"""Hand-written flights pinning down the cleansing, promotion and report boundaries.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.plans import reports
from tarmac.plans.warehouse import FlightLoad
from tarmac.schemas import RAW_FLIGHT_SCHEMA

HEADER = [f.name for f in RAW_FLIGHT_SCHEMA.fields]

# (date, weekday, airline, number, tail, origin, dest, dep_delay, distance, arr_delay, diverted,
#  cancelled, reason, 5 causes, dep_hour, arr_hour)
FLIGHTS = [
    ("2020-03-01", "Sunday", "XA", "1", "N1", "AAA", "BBB", 10.9, 1000.0, 5.0, 0, 0, None, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0),
    ("2020-03-02", "Monday", "XA", "2", "N1", "AAA", "CCC", -3.9, None, None, None, None, None, None, None, None, None, None, 23.0, 1.0),
    ("2020-03-03", "Tuesday", "XB", "3", "N2", "BBB", "AAA", None, 1000.0004, None, 0, 1, "B", None, None, None, None, None, 24.0, None),
    ("2020-03-04", "wednesday", "XB", "4", "N2", "BBB", "CCC", 30.0, 1500.0, 20.0, 1, 0, None, None, None, None, None, None, 0.0, 24.0),
    ("2020-03-05", "Thursday", "XA", "5", "N1", "AAA", "BBB", 0.9, None, 0.0, 0, 0, None, None, None, None, None, None, 24.9, 0.0),
    ("2020-03-06", "Friday", "XC", "6", "N3", "CCC", "AAA", None, 200.0, None, 0, 1, "A", None, None, None, None, None, 12.0, None),
    ("2020-03-07", "Saturday", "ZZ", "7", "N4", "QQQ", "RRR", 5.0, 300.0, 5.0, 0, 0, None, None, None, None, None, None, 17.0, 18.0),
    ("2020-03-07", "Saturday", "ZZ", "8", "N4", "AAA", "RRR", 5.0, 300.0, 5.0, 0, 0, None, None, None, None, None, None, 18.0, 19.0),
    ("2020-03-07", "Saturday", "ZZ", "9", "N4", "AAA", "BBB", 5.0, 300.0, 5.0, 0, 0, None, None, None, None, None, None, 11.0, 12.0),
    ("2020-03-08", "Sunday", "XA", "10", "", "AAA", "BBB", 1.0, 300.0, 1.0, 0, 0, None, None, None, None, None, None, 5.0, 6.0),
    ("2020-03-08", "Sunday", "XA", "11", "N1", "10397", "BBB", 1.0, 300.0, 1.0, 0, 0, None, None, None, None, None, None, 5.0, 6.0),
    ("2020-03-08", "Sunday", "XAA", "12", "N1", "AAA", "BBB", 1.0, 300.0, 1.0, 0, 0, None, None, None, None, None, None, 5.0, 6.0),
    ("2020-03-08", "Sunday", "XA", "13", "N1", "AAA", "BBB", 1.0, 300.0, 1.0, 0, 0, None, None, None, None, None, None, 25.0, 6.0),
    ("2020-03-08", "Sunday", "XA", "14", "N1", "AAA", "BBB", None, 300.0, None, 0, 1, "C", None, None, None, None, None, None, None),
    ("2020-02-30", "Sunday", "XA", "15", "N1", "AAA", "BBB", 2.0, 300.0, 1.0, 0, 0, None, None, None, None, None, None, -0.5, 6.0),
]
AIRPORTS = [
    (1, "AAA", "Alpha Field", "Alpha", 0.0, 0.0),
    (1, "BBB", "Bravo Field", "Bravo", 0.0, 1.0),
    (1, "CCC", "Bravo Field", "Charlie", 0.0, 90.0),
    (1, "DDD", "Delta Field", "Alpha", 0.0, 180.0),
]
AIRLINES = [(1, "XA", "Air A"), (1, "XB", "Air B"), (1, "XC", "Air C"), (1, "XD", "Air D")]


@pytest.fixture(scope="module")
def ld(spark):
    raw = spark.createDataFrame([("f.csv", *r) for r in FLIGHTS], f"source_file string, {RAW_FLIGHT_SCHEMA.simpleString()[7:-1].replace(':', ' ')}")
    ap = spark.createDataFrame(AIRPORTS, "feed_version int, iata string, name string, city string, latitude double, longitude double")
    al = spark.createDataFrame(AIRLINES, "feed_version int, iata string, name string")
    cities = spark.createDataFrame([(1, "Alpha"), (2, "Bravo")], "id long, name string")
    return FlightLoad(raw, ap, al, cities, rejected_at="2020-04-01")


def test_outcomes(ld):
    facts = {r.flight_number for r in ld.facts.collect()}
    quarantined = {r.flight_number: r.reject_reason for r in ld.flight_quarantine.collect()}
    rejects = {r.flight_number: r.reject_reason for r in ld.contract_rejects.collect()}
    assert facts == {1, 2, 3, 4, 5, 6}
    assert quarantined == {7: "origin airport not found", 8: "destination airport not found", 9: "airline not found"}
    assert rejects == {15: "flight_date is null"}


def test_fact_values(ld):
    f = {r.flight_number: r for r in ld.facts.collect()}
    assert f[1].departure_delay == 10 and f[1].is_long_haul is False
    assert f[2].departure_delay == -3 and float(f[2].distance) == pytest.approx(10007.543) and f[2].is_long_haul
    assert f[3].is_long_haul is False and f[3].departure_hour == 24
    assert f[4].day_of_week == -1
    assert float(f[5].distance) == pytest.approx(111.195) and f[5].departure_hour == 24


def test_reports(ld):
    r1 = [(r.iata, r.average_delay) for r in reports.top_delayed_airlines(ld).collect()]
    assert r1 == [("XB", 15.0), ("XA", 2.25), ("XC", 0.0)]
    r2 = [(r.iata, r.percent_of_cancelled) for r in reports.airport_cancellation_rates(ld).collect()]
    assert r2 == [("CCC", 100.0), ("BBB", 50.0), ("AAA", 0.0), ("DDD", 0.0)]
    r3 = [(r.day_part, r.count_of_delays_and_cancellations) for r in reports.disruptions_by_day_part(ld.clean).collect()]
    assert r3 == [("Night", 3), ("Afternoon", 2), ("Morning", 2), ("Evening", 1)]
    r4 = [(r.name, r.summary_time) for r in reports.airline_flight_hours(ld.facts, ld.airlines).collect()]
    assert r4 == [("Air B", 24), ("Air A", 4), ("Air C", None)]
    j4 = [r.iata for r in ld.airport_quarantine.collect()]
    assert j4 == ["CCC"]
    assert ld.airport_quarantine.select(F.max("rejected_at")).first()[0].isoformat() == "2020-04-01"
