"""Streaming jobs over several micro-batches and a restart equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.plans import reports
from tarmac.sources.tables import flight_load
from tarmac.streaming import flights as st


def _split_lines(spark, root, folder, parts):
    """Write the raw lines as several Parquet files, by source file hash."""
    raw = spark.read.parquet(os.path.join(root, "flight_rows.parquet"))
    bucket = F.abs(F.hash("source_file")) % parts
    for i in range(parts):
        raw.filter(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_running_counts_survive_restart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    staged = os.path.join(scratch_dir, "staged")
    _split_lines(spark, root, staged, 3)
    os.makedirs(landing)
    files = sorted(
        os.path.join(staged, p, f)
        for p in os.listdir(staged)
        for f in os.listdir(os.path.join(staged, p))
        if f.endswith(".parquet")
    )
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")

    def arrive(path, i):
        os.link(path, os.path.join(landing, f"lines{i}.parquet"))

    for i, f in enumerate(files[:2]):
        arrive(f, i)
    agg = st.disruptions_by_day_part_stream(st.line_stream(spark, landing, max_files_per_trigger=1))
    st.run_available(agg, out, chk, "complete")
    # restart with the same checkpoint after the last file lands
    arrive(files[2], 2)
    agg = st.disruptions_by_day_part_stream(st.line_stream(spark, landing, max_files_per_trigger=1))
    st.run_available(agg, out, chk, "complete")
    got = {r.day_part: r.count_of_delays_and_cancellations for r in st.latest_snapshot(spark, out).collect()}
    want = {
        r.day_part: r.count_of_delays_and_cancellations
        for r in reports.disruptions_by_day_part(flight_load(spark, root).clean).collect()
    }
    assert got == want
    assert len(os.listdir(out)) >= 3  # one folder per micro-batch


def test_stream_airline_delay_matches_batch(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    _split_lines(spark, root, landing, 2)
    ld = flight_load(spark, root)
    agg = st.airline_delay_stream(st.line_stream(spark, os.path.join(landing, "*")), ld.airlines)
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    st.run_available(agg, out, chk, "complete")
    got = {r.iata: (r.n_flights, round(r.average_delay, 9)) for r in st.latest_snapshot(spark, out).collect()}
    ranking = {r.iata: round(r.average_delay, 9) for r in reports.airline_delay_ranking(ld).collect()}
    assert {k: v[1] for k, v in got.items()} == ranking
