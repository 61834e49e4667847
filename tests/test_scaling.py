"""Jobs that must not do more work than their input asks for, on invented flights."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from collections import Counter
from dataclasses import replace

import pytest

from tarmac.plans import connections, reports
from tests.lines import lines, load

FLIGHT = (
    "origin_airport string, destination_airport string, flight_date date, departure_hour int, arrival_hour int, "
    "cancelled boolean, diverted boolean"
)


def test_connections_are_counted_without_joining_flights(spark, capsys):
    rng, start = random.Random(3), dt.date(2023, 12, 25)
    rows = []
    for _ in range(400):
        a, b = rng.sample("ABCDEFGHIJKLMNOPQRSTUVWX", 2)
        leaves, arrives = rng.randint(0, 24), rng.choice([None, *range(25)])
        rows.append((a, b, start + dt.timedelta(rng.randrange(12)), leaves, arrives, rng.random() < 0.1, rng.random() < 0.1))
    flown = [r for r in rows if not r[5] and not r[6]]
    direct, expected = {r[:2] for r in flown}, {}
    for a, hub, day, leaves, arrives, *_ in flown:
        for other, b, on, hour, *_ in flown:
            if arrives is not None and other == hub and len({a, hub, b}) == 3 and (a, b) not in direct:
                if on == day + dt.timedelta(arrives < leaves) and 1 <= hour - arrives <= 4:
                    expected.setdefault((a, b), Counter())[hub] += 1
    found = connections.one_stop_connections(spark.createDataFrame(rows, FLIGHT))
    best = {pair: min(hubs.items(), key=lambda h: (-h[1], h[0])) for pair, hubs in expected.items()}
    assert {tuple(r) for r in found.collect()} == {(*p, h.total(), len(h), *best[p]) for p, h in expected.items()}
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_repeated_lines_are_found_without_shuffling_whole_lines(spark, capsys):
    raw = lines(
        spark,
        {"tail_number": "x", "cancellation_reason": None},
        {"tail_number": None, "cancellation_reason": "x"},
        {"tail_number": None, "cancellation_reason": "x"},
        {"source_file": "b.csv", "distance": float("nan")},
        {"source_file": "b.csv", "distance": float("nan")},
        {"source_file": "b.csv", "distance": None},
    )
    found = reports.repeated_lines_by_file(raw)
    assert {tuple(r) for r in found.collect()} == {("a.csv", 3, 2, 1), ("b.csv", 3, 2, 1)}
    found.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert exchanges and not any("tail_number" in line for line in exchanges)


def _tasks(paths):
    """The number of the task that wrote each file."""
    return [os.path.basename(p).split("-")[1] for p in paths]
