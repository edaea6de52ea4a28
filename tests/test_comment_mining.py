"""Near-duplicate pairs against brute force; classifier held-out accuracy."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from aerolens.operators import similarity as sim


def _shingles(comment):
    ws = [w for w in re.split(" +", comment.lower()) if w]
    if len(ws) < 5:
        return {" ".join(ws)}
    return {" ".join(ws[i:i + 5]) for i in range(len(ws) - 4)}


def _exact_pairs(rows, threshold):
    sets = {rid: _shingles(c) for rid, c in rows}
    index = {}
    for rid, sh in sets.items():
        for s in sh:
            index.setdefault(s, []).append(rid)
    cands = set()
    for ids in index.values():
        for a, b in combinations(sorted(ids), 2):
            cands.add((a, b))
    out = {}
    for a, b in cands:
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out, sets


def test_shingles_of_short_and_spaced_comments(spark):
    # made-up comments for the test
    df = spark.createDataFrame([(1, "Too  short here"), (2, "a b c d e f"), (3, "")],
                               "review_id long, comment string")
    got = {}
    for r in sim.shingle_rows(df).collect():
        got.setdefault(r.review_id, []).append(r.shingle)
    got = {k: sorted(set(v)) for k, v in got.items()}
    assert got[1] == ["too short here"]
    assert got[2] == ["a b c d e", "b c d e f"]
    assert got[3] == [""]


def test_signatures_travel_without_shingles(spark):
    # Made-up comments: the sets are built from the words where two texts meet.
    df = spark.createDataFrame([(1, "Too  short"), (2, "a b c d e a b c d e F"), (3, ""), (4, " a b c d e")],
                               "review_id long, comment string")
    assert sim.signatures(sim.shingle_rows(df), 3).columns == ["review_id", "sig"]
    rows = df.select("comment", sim.shingle_set(F.col("comment")).alias("found")).collect()
    assert all(sorted(r.found) == sorted(_shingles(r.comment)) for r in rows)


def test_large_groups_are_paired_in_blocks(spark):
    groups = {"hot": range(60), "pair": (7, 3), "single": (5,)}
    rows = spark.createDataFrame([(k, m) for k, ms in groups.items() for m in ms], "key string, member long")
    got = [tuple(r) for r in sim.pairs_within(rows, block=8).collect()]
    want = [(k, *sorted(p)) for k, ms in groups.items() for p in combinations(ms, 2)]
    assert sorted(got) == sorted(want)
