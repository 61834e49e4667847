"""Each job with a DuckDB statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tarmac import jobs
from tarmac.plans.duckdb_sql import DUCKDB_SQL
from tests.compare import same_rows

TABLES = ["flight_rows", "airport_feed", "carrier_feed", "city_lookup", "landing_files", "load_ledger", "code_changes"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_matches_duckdb(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root).execute(DUCKDB_SQL[name]).fetchall()
    problem = same_rows([tuple(r) for r in got], want)
    assert problem is None, f"{name} at {scale}: {problem}"
