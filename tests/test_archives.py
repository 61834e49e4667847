"""Loading from real files: nested folders, zip archives, copies of files, and values that CSV has to quote.

All lines are made up for the test.
"""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pytest

from tarmac.plans.archives import load_landing_area
from tarmac.schemas import RAW_FLIGHT_COLUMNS
from tarmac.sources.files import discover_files, read_airlines_csv, read_landed_flights

BASE = {
    "flight_date": "2024-01-02", "day_of_week": "Tuesday", "airline": "XA", "origin_airport": "AAA",
    "destination_airport": "BBB", "departure_delay": "3.0", "distance": "NaN", "cancelled": "0", "departure_hour": "7.0",
}


def _csv(*tails: str, **more: str) -> str:
    out = io.StringIO()
    writer = csv.DictWriter(out, RAW_FLIGHT_COLUMNS, lineterminator="\n")
    writer.writeheader()
    for k, tail in enumerate(tails):
        writer.writerow({**BASE, "flight_number": str(k + 1), "tail_number": tail, **more})
    return out.getvalue()


ODD = ['a,"b"', "two\nlines", "dos\r\nlines", " blanks ", "back\\slash", "é", "n/a"]


@pytest.fixture()
def area(scratch_dir):
    root = os.path.join(scratch_dir, "landing area+1")
    os.makedirs(f"{root}/deep/er")
    os.makedirs(f"{root}/archives")
    for path, text in {
        "deep/er/loose.csv": _csv(*ODD),
        "deep/copy.csv": _csv("loses"),
        "upper.CSV": _csv("ignored"),
        "empty.csv": _csv(),
        "README.txt": "no flights",
    }.items():
        with open(f"{root}/{path}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    with zipfile.ZipFile(f"{root}/archives/one.zip", "w") as archive:
        archive.writestr("x/packed.csv", _csv(*ODD, ""))
        archive.writestr("a/copy.csv", _csv("wins"))
        archive.writestr("x/README.txt", "no flights")
    with zipfile.ZipFile(f"{root}/archives/two.zip", "w") as archive:
        archive.writestr("y/packed.csv", _csv("loses"))
    return root


def _feeds(spark):
    airports = [(1, "AAA", "A", "A", 0.0, 0.0), (1, "BBB", "B", "B", 0.0, 1.0)]
    schema = "feed_version int, iata string, name string, city string, latitude double, longitude double"
    return spark.createDataFrame(airports, schema), spark.createDataFrame([(1, "XA", "X")], "feed_version int, iata string, name string")


def test_facts_come_from_the_first_copy_of_each_file(spark, area):
    facts = load_landing_area(spark, area, *_feeds(spark)).collect()
    assert sorted(f.tail_number for f in facts) == sorted([*ODD, *ODD, "wins"])
    assert {str(f.distance) for f in facts} == {"111.195"} and {f.departure_hour for f in facts} == {7}
    loaded = spark.createDataFrame([("loose.csv",), ("copy.csv",)], "file_name string")
    assert load_landing_area(spark, area, *_feeds(spark), loaded).count() == len(ODD)


def test_manifest_lists_files_at_any_depth(spark, area):
    found = {(r.path, r.archive and r.archive.rpartition("/")[2]): r.size_bytes for r in discover_files(spark, area).collect()}
    assert set(found) == {
        ("deep/er/loose.csv", None), ("deep/copy.csv", None), ("upper.CSV", None), ("empty.csv", None), ("README.txt", None),
        ("x/packed.csv", "one.zip"), ("a/copy.csv", "one.zip"), ("x/README.txt", "one.zip"), ("y/packed.csv", "two.zip"),
    }
    assert found["x/README.txt", "one.zip"] == 10


def test_both_readers_agree_on_short_long_and_unparsable_rows(spark, scratch_dir):
    text = _csv("N1").splitlines()[0] + '\n2024-01-02,Monday\n"",,XA,1,N1,AAA,BBB,late,1e2,-3,x,1.5,,,,,,,24.9,1,extra\n'
    os.makedirs(f"{scratch_dir}/a")
    with open(f"{scratch_dir}/a/f.csv", "w", encoding="utf-8") as file:
        file.write(text)
    with zipfile.ZipFile(f"{scratch_dir}/a/f.zip", "w") as archive:
        archive.writestr("g.csv", text)
    rows = read_landed_flights(spark, f"{scratch_dir}/a", discover_files(spark, f"{scratch_dir}/a")).collect()
    by_file = {name: [tuple(r)[1:] for r in rows if r.source_file == name] for name in ("f.csv", "g.csv")}
    assert len(by_file["f.csv"]) == 2 and by_file["f.csv"] == by_file["g.csv"]


def test_an_unreadable_archive_fails_the_load(spark, area):
    with open(f"{area}/archives/three.zip", "wb") as file:
        file.write(b"PK\x03\x04 deliberately broken for the test")
    with pytest.raises(Exception, match="unreadable archive"):
        load_landing_area(spark, area, *_feeds(spark)).collect()


def test_reference_csv(spark, scratch_dir):
    with open(f"{scratch_dir}/airlines.csv", "w", encoding="utf-8") as file:
        file.write('code,label\nXA,"Air ""A"", Inc"\nXB,\n')
    assert [tuple(r) for r in read_airlines_csv(spark, f"{scratch_dir}/airlines.csv").collect()] == [("XA", 'Air "A", Inc'), ("XB", None)]
