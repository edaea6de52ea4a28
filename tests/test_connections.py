"""Fewest legs between cities, against a search from every hub."""

from __future__ import annotations

import pytest

from aerolens.operators import graphs
from aerolens.plans import analytics as an
from aerolens.plans.tables import VALID_TRIPS_SQL
from tests.conftest import data_dir, duck_for


def plain_legs(starts, links):
    found = {}
    for start in starts:
        found[start, start] = (0, None)
        latest, legs = {start}, 0
        while latest:
            legs += 1
            onward = {}
            for src, dst in sorted(links):
                if src in latest and (start, dst) not in found:
                    onward.setdefault(dst, (legs, src))
            found |= {(start, dst): step for dst, step in onward.items()}
            latest = set(onward)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_connections_match_a_plain_search(spark, folder):
    path = data_dir(folder)
    con = duck_for(path)
    links = set(con.execute(f"SELECT origin, destination FROM ({VALID_TRIPS_SQL}) WHERE destination IS NOT NULL").fetchall())
    hubs = {h for h, in con.execute("SELECT hub_city FROM airlines").fetchall()}
    got = an.hub_connections(spark, path).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == plain_legs(hubs, links) and len(got) == len(plain_legs(hubs, links))


def test_legs_follow_the_direction_of_routes(spark):
    links = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "D"), ("D", "C"), ("C", "A"), ("E", "A")], "src string, dst string")
    starts = spark.createDataFrame([("A",), ("A",), ("Z",)], "origin string")
    assert {tuple(r) for r in graphs.fewest_legs(starts, links).collect()} == {
        ("A", "A", 0, None), ("A", "B", 1, "A"), ("A", "D", 1, "A"), ("A", "C", 2, "B"), ("Z", "Z", 0, None)}
