"""Runs of words against a search for every period."""

from __future__ import annotations

import random

from aerolens.llm import repetition


def plain_runs(words, least):
    """Every maximal stretch with a period, named by its smallest one."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at - start + q >= max(least, 2 * q):
                found.setdefault((start, at - start + q), q)
            at += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(1500):
        n, kinds = rng.randint(0, 70), rng.choice([1, 2, 3, 9])
        words = [b"%d" % rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            a, p = rng.randrange(n), rng.randint(1, 1 + n // 3)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
        for least in (2, 5, 12):
            assert repetition.text_runs(words, least) == plain_runs(words, least)


def test_first_period_of_a_run_stays():
    words = b"so it goes on and on and on and on and on and on and on then stops".split()
    runs = repetition.text_runs(words, 12)
    assert runs == [(3, 13, 2)]
    assert b" ".join(repetition.collapse(words, runs)) == b"so it goes on and then stops"


def test_odd_rows(spark):
    line = "home news sport "
    rows = [(1, None, 5), (2, "", 5), (3, " \n\t", 5), (4, line * 40_000, 5), (None, "one word", 5), (7, "a b", 5), (7, "a b", 5)]
    columns = "doc_id long, text string, runs int"
    got = repetition.find_runs(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got) == [
        (0, 2, [], "one word"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
        (4, 120_000, [(0, 120_000, 3)], line.strip()), (7, 2, [], "a b"), (7, 2, [], "a b")]
    assert repetition.find_runs(spark.createDataFrame([], columns)).count() == 0
