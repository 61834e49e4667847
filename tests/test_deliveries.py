"""Current records and restated months on hand-made facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.plans import deliveries
from tarmac.schemas import FACT_COLUMNS

DAY, JAN, FEB, MAR = (dt.date(2024, 1, 5), *(dt.date(2024, m, 1) for m in (1, 2, 3)))


@pytest.fixture()
def files(spark):
    rows = [
        ("/a/one.csv", "one.csv", dt.datetime(2024, 2, 1, 0, 30)),
        ("/b/two.csv", "two.csv", dt.datetime(2024, 3, 9)),
        ("/resent/one.csv", "one.csv", dt.datetime(2024, 3, 20)),
    ]
    return spark.createDataFrame(rows, "path string, file_name string, modified_at timestamp")


def _facts(spark, rows):
    """Facts from (flight number, tail, cancelled, source file); all other columns are equal or null."""
    given = spark.createDataFrame(rows, "flight_number int, tail_number string, cancelled boolean, source_file string")
    fixed = {"flight_date": F.lit(DAY), "airline": F.lit("AA"), "origin_airport": F.lit("X"), "destination_airport": F.lit("Y")}
    rest = {c: fixed.get(c, F.lit(None).cast("int")) for c in FACT_COLUMNS if c not in given.columns}
    return given.withColumns(rest)


def test_the_file_delivered_last_gives_the_record(spark, files):
    rows = [
        (1, "old", False, "/a/one.csv"),
        (1, "b", False, "/b/two.csv"),
        (1, "a", False, "/b/two.csv"),
        (1, "a", False, "/b/two.csv"),
        (1, "unlisted", False, "/z.csv"),
        (2, "x", False, "/resent/one.csv"),
        (2, None, False, "/resent/one.csv"),
        (3, "u", False, "/y.csv"),
        (3, "v", False, "/z.csv"),
    ]
    found = deliveries.current_flight_records(_facts(spark, rows), files)
    assert found.columns == [*FACT_COLUMNS, "source_file", "n_reports"]
    assert {r.flight_number: (r.tail_number, r.source_file, r.n_reports) for r in found.collect()} == {
        1: ("a", "/b/two.csv", 5),
        2: (None, "/resent/one.csv", 2),
        3: ("v", "/z.csv", 2),
    }


def test_facts_of_a_flight_are_brought_together_once(spark, files, capsys):
    varied = {c: F.col("tail_number") for c in ("airline", "origin_airport", "destination_airport")}
    facts = _facts(spark, [(1, "a", False, "/a/one.csv")]).withColumns(varied)
    facts = facts.withColumn("flight_date", F.date_add("flight_date", F.col("flight_number")))
    deliveries.current_flight_records(facts, files).explain()
    plan = capsys.readouterr().out.splitlines()
    assert sum("Exchange hashpartitioning(" in line and "flight_number" in line for line in plan) == 1


def test_late_files_restate_a_month_and_resent_ones_do_not(spark, files):
    rows = [(k, "t", k == 1, "/a/one.csv") for k in range(4)]
    rows += [(9, "t", True, "/b/two.csv"), (1, "t", True, "/resent/one.csv"), (1, "t", True, "/unlisted.csv")]
    found = deliveries.monthly_restatements(_facts(spark, rows), files).orderBy("reported_month").collect()
    assert [tuple(r) for r in found] == [(JAN, FEB, 4, 4, 1, 0.25), (JAN, MAR, 1, 5, 2, 0.4)]
