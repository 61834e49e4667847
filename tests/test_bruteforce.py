"""Jobs without a SQL statement, checked against brute-force Python over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from tarmac import jobs
from tarmac.sources.tables import flight_load


@pytest.fixture(scope="module")
def small(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    ld = flight_load(spark, root)
    facts = ld.facts.toPandas()
    airports = sorted(r.iata for r in ld.airports.select("iata").collect())
    return root, facts, airports


def test_components_match_union_find(spark, small):
    root, facts, airports = small
    parent = {a: a for a in airports}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d in zip(facts.origin_airport, facts.destination_airport):
        ra, rb = find(o), find(d)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in airports:
        members[find(a)].append(a)
    want = {a: (min(members[find(a)]), len(members[find(a)])) for a in airports}
    got = {r.iata: (r.component, r.component_size) for r in jobs.airport_network_components(spark, root).collect()}
    assert got == want


def test_hub_rank_matches_power_iteration(spark, small):
    root, facts, airports = small
    n = len(airports)
    ix = {a: i for i, a in enumerate(airports)}
    w = np.zeros((n, n))
    for o, d in zip(facts.origin_airport, facts.destination_airport):
        w[ix[o], ix[d]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[out == 0].sum()
        contrib = (s[out > 0] / out[out > 0]) @ w[out > 0]
        s = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {r.iata: (r.score, r.position) for r in jobs.airport_hub_rank(spark, root).collect()}
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for a in airports:
        assert abs(got[a][0] - s[ix[a]]) < 1e-9
    positions = sorted(got.values(), key=lambda v: v[1])
    assert [p for _, p in positions] == list(range(1, n + 1))


def test_two_leg_reach_matches_sets(spark, small):
    root, facts, airports = small
    out = defaultdict(set)
    for o, d in zip(facts.origin_airport, facts.destination_airport):
        out[o].add(d)
    want = {}
    for a in airports:
        one = out[a] - {a}
        two = set(out[a])
        for b in out[a]:
            two |= out[b]
        want[a] = (len(one), len(two - {a}))
    got = {r.iata: (r.one_leg, r.within_two) for r in jobs.reachable_within_two_legs(spark, root).collect()}
    assert got == want


def test_rotation_breaks_match_sorted_scan(spark, small):
    root, facts, _ = small
    flown = facts[~facts.cancelled].sort_values(
        ["tail_number", "flight_date", "departure_hour", "flight_number", "origin_airport", "destination_airport"]
    )
    want = {}
    for tail, g in flown.groupby("tail_number", sort=False):
        o = list(g.origin_airport)
        d = list(g.destination_airport)
        want[tail] = (len(g), sum(1 for i in range(1, len(g)) if o[i] != d[i - 1]))
    got = {r.tail_number: (r.n_legs, r.n_breaks) for r in jobs.tail_rotation_breaks(spark, root).collect()}
    assert got == want


def test_approximations_within_bounds(spark, small):
    root, facts, _ = small
    tails = facts.groupby("airline").tail_number.nunique().to_dict()
    for r in jobs.approx_distinct_tails_by_airline(spark, root).collect():
        exact = tails[r.airline]
        if exact <= 100:
            assert r.n_tails_approx == exact
        assert abs(r.n_tails_approx - exact) <= 0.05 * exact
    flown = facts[~facts.cancelled]
    for r in jobs.approx_delay_quantiles_by_airport(spark, root).collect():
        v = np.sort(flown[flown.origin_airport == r.origin_airport].departure_delay.to_numpy())
        n = len(v)
        assert r.n_flights == n
        for p, got in ((0.5, r.p50_approx), (0.9, r.p90_approx)):
            assert got in v
            assert (v < got).sum() <= (p + 0.01) * n
            assert (v <= got).sum() >= (p - 0.01) * n
    total = len(facts)
    routes = facts.groupby(["origin_airport", "destination_airport"]).size().to_dict()
    listed = {(r.origin_airport, r.destination_airport): r.n_flights_approx for r in jobs.approx_busiest_routes(spark, root).collect()}
    for k, c in routes.items():
        if c >= 0.01 * total:
            assert k in listed
        if c < 0.005 * total:
            assert k not in listed
    for k, v in listed.items():
        assert abs(v - routes[k]) <= 0.001 * total


def test_reconciliation_law(spark, small):
    root, _, _ = small
    for r in jobs.file_reconciliation(spark, root).collect():
        assert r.cleaned_rows <= r.raw_rows
        assert r.cleaned_rows == r.facts + r.contract_rejects + r.quarantined_flights


def test_drop_audit_sums_to_lines(spark, small):
    root, _, _ = small
    total = sum(r.n_rows for r in jobs.cleansing_drop_audit(spark, root).collect())
    assert total == flight_load(spark, root).raw.count()
