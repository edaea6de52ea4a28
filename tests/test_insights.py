"""Name matches, rating histories and complaint patterns, against SQL and brute force."""

from __future__ import annotations

import itertools
import re
from decimal import Decimal

import pytest

from aerolens.operators import patterns, reputation
from aerolens.plans.tables import COMMENTS_SQL, REVIEWERS_SQL

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def plain_reason(a, b):
    """Why two folded names match, by comparing them word by word."""
    a, b = a.split(" "), b.split(" ")
    differ = [sorted(p, key=len) for p in zip(a, b) if p[0] != p[1]]
    if len(a) != len(b) or len(differ) != 1:
        return None
    short, long = differ[0]
    if len(short) == 1 < len(long) and long.startswith(short):
        return "initial"
    if len(short) < 4 or len(long) - len(short) > 1:
        return None
    if len(short) == len(long):
        return "spelling" if sum(x != y for x, y in zip(short, long)) == 1 else None
    return "spelling" if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else None


def test_rating_before_counts_earlier_days_only(spark):
    rows = [(1, "a", "2020-01-01", 4), (2, "a", "2020-01-01", 8), (3, "a", "2020-01-02", None),
            (4, "a", "2020-01-03", 9), (5, "b", "2020-01-03", 1)]
    reviews = spark.createDataFrame(rows, "review_id long, airline string, d string, rating int").selectExpr(
        "*", "cast(d as date) published_on")
    got = {r.review_id: (r.n_before, r.avg_before, r.gap) for r in reputation.rating_before(reviews).collect()}
    assert got == {1: (0, None, None), 2: (0, None, None), 3: (2, 6.0, None), 4: (2, 6.0, 3.0), 5: (0, None, None)}


def test_turning_point_takes_the_earliest_of_equal_months(spark):
    rows = [("a", 2020, m, r) for m, r in ((1, 2), (2, 2), (3, 9), (4, 9))]
    rows += [("tie", 2020, m, r) for m, r in ((1, 1), (2, 5), (3, 1))] + [("flat", 2020, m, 7) for m in (3, 4, 5)] + [("one", 2020, 1, 3)]
    got = reputation.turning_points(spark.createDataFrame(rows, "airline string, review_year int, review_month int, rating int"))
    assert {r.airline: tuple(r)[1:] for r in got.collect()} == {
        "a": (2020, 3, 2, 2, 2.0, 9.0, 1.0), "tie": (2020, 2, 1, 2, 1.0, 3.0, pytest.approx(0.25)),
        "flat": (2020, 4, 1, 2, 7.0, 7.0, None)}


def test_exactly_the_least_share_is_enough(spark):
    # Made-up complaints: 7 of 140 name both causes.
    rows = [("late bags",)] * 7 + [("late",)] * 3 + [("other",)] * 130
    found = patterns.complaint_causes(spark.createDataFrame(rows, "comment string"), ["late", "bag"])
    assert [tuple(r) for r in patterns.frequent_cause_sets(found).collect()] == [("bag,late", 2, 7, pytest.approx(14.0))]
    assert patterns.frequent_cause_sets(found, Decimal("0.051")).count() == 0
    assert patterns.frequent_cause_sets(found.limit(0)).count() == 0
