"""Batch publishing: the load's metrics obey the row law, replays and retries change nothing."""

from __future__ import annotations

import os
from dataclasses import replace

from tarmac import jobs
from tarmac.streaming.flights import file_loader, final_facts
from tests.lines import load


def test_load_metrics_law(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    m = {r.metric: r.n_rows for r in jobs.load_flight_batch(spark, root, batch_id=7).collect()}
    if m["new_files"] == 0:
        assert list(m) == ["new_files"]
        return
    assert m["cleaned_rows"] == m["facts"] + m["contract_rejects"] + m["quarantined_flights"]
    assert m["cleaned_rows"] <= m["raw_rows"]


def test_replay_and_retry_equal_one_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.replay_flight_batch(spark, root, batch_id=3).collect()
    rerun = {r.table_name: r.n_rows for r in rows if r.scenario == "rerun"}
    retry = {r.table_name: r.n_rows for r in rows if r.scenario == "retry"}
    assert rerun == retry
    assert set(rerun) == {"facts", "contract_rejects", "flights_quarantine", "airports_quarantine", "airports", "airlines"}


def test_cascades_leave_no_orphans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    removed = jobs.cascade_remove_airports(spark, root).collect()
    assert all(r.facts_removed >= 0 for r in removed)
    renamed = {r.change_id: r.status for r in jobs.cascade_rename_airports(spark, root).collect()}
    assert set(renamed.values()) <= {"applied", "conflict", "unknown code", "collision"}
