"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or a user and an assistant speak in turn, after
one system message at most.  Every turn is kept, given the other role or
deleted, and missing turns are inserted; the cheapest way wins.

The search is a depth-first branch-and-bound over the edits.  Its stack is
explicit.  A prefix of edits is given up when its cost and the least that the
remaining turns must cost exceed the best repair known so far, or when a better
prefix has led to the same turn and the same last speaker.  The search ends when the
stack is empty, which proves the best repair optimal.  Long conversations are
searched ``SEGMENT`` turns at a time, for each speaker that a segment may begin
and end with; edits that all of these agree on are final and are written out.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs unless it is deleted.
TRUNCATED_COST = 5
SEGMENT = 64
BATCH_ROWS, BATCH_CHARS = 8192, 1 << 24

# Who has spoken last: nobody, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND_ENDS = (START, ASSISTANT)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
           (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NAMES = {"u": "user", "a": "assistant"}

FAULTS = ("blank", "duplicate", "truncated")
TURN_FIELDS = ("conv_id long, turn long, fault string, old_role string, edit string, cost long, "
               "role string, text string")
SUMMARY_FIELDS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                  "cost long, audit string, repaired_sha256 string")


def _missing(state: int) -> tuple[str, int]:
    """The role that is due after ``state``, and the state after it."""
    role = "a" if state == USER else "u"
    return role, FOLLOWS[state, role]


def _options(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that take up ``turn`` after ``state``: edit, cost, next state.

    A turn is the first letter of its role (``?`` for an unknown role), upper
    case (``!``) if it breaks off, or ``x`` if it has to go.
    """
    found = [(DELETE, COSTS[DELETE], state)]
    if turn != "x":
        extra = TRUNCATED_COST if turn in "SUA!" else 0
        role, (due, after) = turn.lower(), _missing(state)
        if role != due:
            found.append((REROLE, COSTS[REROLE] + extra, after))
        if (state, role) in FOLLOWS:
            found.append((KEEP, COSTS[KEEP] + extra, FOLLOWS[state, role]))
    return found


def _suffix_bounds(turns: str, goals: tuple[int, ...]) -> list[list[float]]:
    """Least cost of what follows each turn, by who has spoken last before it."""
    def with_inserts(bounds: list[float]) -> list[float]:
        for _ in NAMES:
            bounds = [min(bounds[state], COSTS[INSERT] + bounds[_missing(state)[1]]) for state in STATES]
        return bounds

    bounds = [with_inserts([0 if state in goals else math.inf for state in STATES])]
    for turn in reversed(turns):
        bounds.append(with_inserts([min(cost + bounds[-1][after] for _, cost, after in _options(turn, state))
                                    for state in STATES]))
    return bounds[::-1]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, state: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and edits of the best way through ``turns`` from ``state`` to one of ``goals``.

    Among equally cheap ways the one whose letters sort first wins.  None if
    no edits lead there.
    """
    least = _suffix_bounds(turns, goals)
    best = (math.inf, "")
    known: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, state, 0, "")]
    while stack:
        place, state, cost, audit = stack.pop()
        bound = cost + least[place][state]
        if bound == math.inf or (bound, audit) > best or known.get((place, state), best) < (cost, audit):
            continue
        known[place, state] = cost, audit
        if place == len(turns) and state in goals:
            best = min(best, (cost, audit))
        ways = [(place, _missing(state)[1], cost + COSTS[INSERT], audit + INSERT)]
        if place < len(turns):
            ways += [(place + 1, after, cost + more, audit + edit)
                     for edit, more, after in _options(turns[place], state)]
        # The most promising way is looked at first.
        stack += sorted(ways, key=lambda w: (w[2] + least[w[0]][w[1]], w[3]), reverse=True)
    return None if best[0] == math.inf else best


def repair(turns: Iterable[tuple[str, object]]) -> Iterator[tuple[str, int, str | None, object]]:
    """Best edits of one conversation: edit, cost, role and what came with the turn.

    ``turns`` gives the letter of each turn and anything else to hand back.
    ``role`` is ``u`` or ``a`` for a new role and None where it stays or goes.
    Holds one segment of turns and those whose edits still depend on later ones.
    """
    ways, waiting, segment = {START: (0, "")}, deque(), []
    speaker = START

    def settle(edits: str) -> Iterator[tuple[str, int, str | None, object]]:
        nonlocal speaker
        for edit in edits:
            letter, held = (None, None) if edit == INSERT else waiting.popleft()
            cost, role = COSTS[edit], None
            if edit != DELETE:
                due = _missing(speaker)[0]
                role = due if edit != KEEP else None
                cost += TRUNCATED_COST if letter and letter in "SUA!" else 0
                speaker = FOLLOWS[speaker, letter.lower() if edit == KEEP else due]
            yield edit, cost, role, held

    def onward(goals: list[tuple[int, ...]]) -> dict[int, tuple[int, str]]:
        found = {}
        for goal in goals:
            ends = [(cost + more[0], audit + more[1]) for state, (cost, audit) in ways.items()
                    if (more := cheapest_edits("".join(segment), state, goal))]
            if ends:
                found[goal[0]] = min(ends)
        return found

    for letter, held in turns:
        waiting.append((letter, held))
        segment.append(letter)
        if len(segment) < SEGMENT:
            continue
        ways, segment = onward([(state,) for state in STATES]), []
        # What may follow nobody or the system may follow the assistant as well,
        # if a later system message is deleted.
        for state in (START, SYSTEM):
            if state in ways and ways[ASSISTANT][0] + COSTS[DELETE] < ways[state][0]:
                del ways[state]
        final = os.path.commonprefix([audit for _, audit in ways.values()])
        yield from settle(final)
        ways = {state: (cost, audit[len(final):]) for state, (cost, audit) in ways.items()}
    yield from settle(onward([SOUND_ENDS])[START][1])


def _letter(role: str | None, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    letter = role[0] if role and role[0] in "sua" else "?"
    return letter if fault is None else "!" if letter == "?" else letter.upper()


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``copy`` (how often role and text were said up to here) and ``fault``.

    A turn without a character other than white space is ``blank``, one whose
    role and text have been said before in the conversation ``duplicate``, and
    one whose last such character ends no sentence ``truncated``; the first
    that applies counts.
    """
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    visible = r"[^\x20\x09-\x0D]"
    text = F.coalesce("text", F.lit(""))
    return turns.withColumn("copy", F.row_number().over(said)).withColumn(
        "fault", F.when(~text.rlike(visible), FAULTS[0]).when(F.col("copy") > 1, FAULTS[1])
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), FAULTS[2]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by ``turn``, nulls first, then by role and
    text.  Returns one row per edit: ``conv_id``, ``turn``, ``fault``,
    ``old_role``, ``edit`` (``K`` keep, ``R`` new role, ``D`` delete, ``I``
    insert), ``cost``, and the repaired ``role`` and ``text``, null where the
    turn is deleted.  An inserted turn has an empty text and a null ``turn``
    and ``old_role``.  A null text is blank, a null or unknown role has to
    change, rows with a null ``conv_id`` are one conversation, and an empty
    table gives no rows.

    The rows of a conversation lie in one partition, in the order of the
    repaired conversation.  A task reads them as a stream, so a conversation may
    be longer than its memory.
    """
    rows = find_faults(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
                       .repartition("conv_id"))
    ordered = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = read(batches)
        ahead = next(source, None)

        def conversation(conv_id: int | None) -> Iterator[tuple[str, tuple]]:
            nonlocal ahead
            while ahead and ahead[0] == conv_id:
                row, ahead = ahead, next(source, None)
                yield _letter(row[2], row[4]), row

        def edits() -> Iterator[tuple]:
            while ahead:
                conv_id = ahead[0]
                for edit, cost, role, row in repair(conversation(conv_id)):
                    _, turn, old, text, fault = row or (None, None, None, "", None)
                    gone = edit == DELETE
                    yield (conv_id, turn, fault, old, edit, cost,
                           None if gone else NAMES.get(role, old), None if gone else text)

        yield from _batches(edits(), TURN_FIELDS)

    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(run, TURN_FIELDS)


def _batches(rows: Iterator[tuple], fields: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    names, kinds = zip(*(f.split() for f in fields.split(", ")), strict=True)
    kinds = [pa.int64() if k == "long" else pa.string() for k in kinds]

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*kept, strict=True), kinds, strict=True)],
                               list(names))

    kept, held = [], 0
    for row in rows:
        kept.append(row)
        held += len(row[-1] or "")
        if len(kept) >= BATCH_ROWS or held >= BATCH_CHARS:
            yield batch()
            kept, held = [], 0
    if kept:
        yield batch()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose row order it needs.

    ``gaps`` counts turn numbers that are missing between the first and the
    last, ``illegal`` neighbours that may not follow each other, both before the
    repair, and the next three the turns with each fault.  ``audit`` strings
    the edits together, and ``repaired_sha256`` is the checksum of the repaired
    ``role:text`` lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(summaries(batches), SUMMARY_FIELDS)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for batch in batches:
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current:
                        yield current.result()
                    current = _Summary(conv_id)
                current.add(*row)
        if current:
            yield current.result()

    return edits.mapInArrow(run, SUMMARY_FIELDS)


class _Summary:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.faults, self.cost, self.audit = conv_id, dict.fromkeys(FAULTS, 0), 0, []
        self.first = self.last = self.speaker = None
        self.turns = self.illegal = 0
        self.lines, self.sha256 = 0, hashlib.sha256()

    def add(self, turn: int | None, fault: str | None, old_role: str | None, edit: str, cost: int,
            role: str | None, text: str | None) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            speaker = (old_role or "?")[0]
            self.illegal += self.speaker is not None and self.speaker + speaker not in ("su", "ua", "au")
            self.speaker = speaker
        if edit != DELETE:
            self.sha256.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
            self.lines += 1

    def result(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.sha256.hexdigest())
