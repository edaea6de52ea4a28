"""Cheapest repairs of conversations against a search over all edits."""

from __future__ import annotations

import heapq
import random

from aerolens.llm import conversations as cv

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(turns):
    """Cost and edits by a search in order of cost, then of letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        ways = [(5, "I", 0, r) for r in "ua"]
        if at < len(turns):
            more = 5 if turns[at] in "SUA!" else 0
            ways.append((2, "D", 1, None))
            if turns[at] != "x":
                ways += [(more, "K", 1, turns[at].lower()), (1 + more, "R", 1, "u"), (1 + more, "R", 1, "a")]
        for price, edit, step, role in ways:
            after = last if role is None else AFTER.get((last, role))
            if after is not None:
                heapq.heappush(heap, (cost + price, audit + edit, at + step, after))


def test_search_finds_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(800):
        kinds = rng.choice(["ua", "suaxSUA?!", "sua", "x", "s"])
        turns = "".join(rng.choice(kinds) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 20, 63, 64, 65, 150])))
        edits = list(cv.repair((t, i) for i, t in enumerate(turns)))
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == plain_repair(turns)
        assert [e[3] for e in edits if e[3] is not None] == list(range(len(turns)))


# Conversations made up for the tests.
COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello!", ""), (1, 1, "user", "Hello!", ""),
            (1, 3, "user", "Hi, how are you?", ""), (2, 0, "user", "Are you there?", "")]
    got = cv.repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [tuple(r) for r in got if r.conv_id == 1] == [
        (1, 0, None, "system", "K", 0, "system", "Be kind."), (1, 1, None, "user", "K", 0, "user", "Hello!"),
        (1, 1, "duplicate", "user", "D", 2, None, None),
        (1, 3, None, "user", "R", 1, "assistant", "Hi, how are you?")]
    assert [(r.edit, r.role) for r in got if r.conv_id == 2] == [("D", None)]


def test_long_conversation_is_read_as_a_stream(spark):
    rows = spark.range(30_000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    got = cv.summarise_repairs(cv.repair_conversations(rows)).collect()
    assert [tuple(r)[:8] for r in got] == [(7, 0, 0, 0, 0, 0, 0, "K" * 30_000)]


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (None, 0, "user", "Who?", "x"), (None, 4, "tool", "Me.", "x"),
            (3, 2, "", "Yes.", "x"), (3, None, "assistant", "No", "x")]
    got = cv.summarise_repairs(cv.repair_conversations(spark.createDataFrame(rows, COLUMNS))).collect()
    assert sorted((r.conv_id or 0, r.gaps, r.blank, r.truncated, r.illegal, r.cost, r.audit) for r in got) == [
        (0, 3, 0, 0, 1, 1, "KR"), (1, 0, 1, 0, 0, 2, "D"), (3, 0, 0, 1, 1, 4, "DD")]
    assert cv.summarise_repairs(cv.repair_conversations(spark.createDataFrame([], COLUMNS))).count() == 0
