"""Approximate summaries and graph jobs against exact brute-force answers."""

from __future__ import annotations

import math

import pytest

from aerolens.plans import analytics as an
from aerolens.plans import tables as tj
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_5_percent(spark, folder):
    d = data_dir(folder)
    exact = dict(duck_for(d).execute(
        "SELECT airline, count(DISTINCT trim(name, ' ')) FROM staged_reviews GROUP BY 1"
    ).fetchall())
    got = dict(an.approx_distinct_reviewers(spark, d).collect())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_rating_quantiles_rank_error(spark, folder):
    d = data_dir(folder)
    con = duck_for(d)
    sql = tj.with_tables(tj.REVIEW_DATES_SQL_BODY) + """
        SELECT v.airline, d.review_year, list(v.rating ORDER BY v.rating)
        FROM valid v JOIN review_dates d USING (review_id)
        WHERE v.rating IS NOT NULL AND d.review_year IS NOT NULL GROUP BY 1, 2"""
    exact = {(a, y): r for a, y, r in con.execute(sql).fetchall()}
    got = {(r.airline, r.review_year): r for r in an.approx_rating_quantiles(spark, d).collect()}
    assert got.keys() == exact.keys()
    for key, ratings in exact.items():
        n = len(ratings)
        row = got[key]
        assert row.n == n
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, r in enumerate(ratings) if r == value]
            assert ranks, (key, value)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _trip_graph(folder):
    con = duck_for(data_dir(folder))
    sql = tj.with_tables(tj.TRIPS_SQL_BODY, tj.VALID_TRIPS_SQL_BODY) + \
        "SELECT origin, destination FROM valid_trips"
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, folder):
    trips = _trip_graph(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for o, dst in trips:
        for c in (o, dst):
            if c is not None:
                parent.setdefault(c, c)
    for o, dst in trips:
        if o is not None and dst is not None:
            a, b = find(o), find(dst)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: [ord(ch) for ch in s])
        for c in members:
            want[c] = (smallest, len(members))
    got = {r.city: (r.component, r.component_size)
           for r in an.route_network_components(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_city_rank_matches_power_iteration(spark, folder):
    trips = _trip_graph(folder)
    nodes = sorted({c for t in trips for c in t if c is not None})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = {}
    for o, dst in trips:
        if o is not None and dst is not None:
            w[(idx[o], idx[dst])] = w.get((idx[o], idx[dst]), 0) + 1
    out = [0.0] * n
    for (a, _), v in w.items():
        out[a] += v
    s = [1.0 / n] * n
    for _ in range(2000):
        dangling = sum(s[i] for i in range(n) if out[i] == 0)
        nxt = [0.15 / n + 0.85 * dangling / n] * n
        for (a, b), v in w.items():
            nxt[b] += 0.85 * s[a] * v / out[a]
        s = nxt
    got = dict(an.city_rank(spark, data_dir(folder)).collect())
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for c, i in idx.items():
        assert abs(got[c] - s[i]) < 1e-9


def test_airline_networks_match_union_find(spark):
    d = data_dir("odd")
    sql = tj.with_tables(tj.TRIPS_SQL_BODY, tj.VALID_TRIPS_SQL_BODY) + """
        SELECT v.airline, t.origin, t.destination
        FROM valid_trips t JOIN valid v USING (review_id)"""
    rows = duck_for(d).execute(sql).fetchall()
    want = {}
    for airline in {r[0] for r in rows}:
        parent = {}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        mine = [(o, t) for a, o, t in rows if a == airline]
        for o, t in mine:
            for c in (o, t):
                if c is not None:
                    parent.setdefault(c, c)
        for o, t in mine:
            if o is not None and t is not None:
                a, b = find(o), find(t)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        groups = {}
        for c in parent:
            groups.setdefault(find(c), []).append(c)
        for members in groups.values():
            for c in members:
                want[(airline, c)] = (min(members), len(members))
    got = {(r.airline, r.city): (r.component, r.component_size)
           for r in an.airline_route_networks(spark, d).collect()}
    assert got == want
