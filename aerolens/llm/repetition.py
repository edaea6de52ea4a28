"""Stretches of a text that repeat themselves, word by word.

A run is a stretch of words with a period ``q``: words ``q`` apart are the
same, and the stretch holds at least two periods.  Looping output of a language
model, a menu printed thrice and a stuck crawler all leave runs.

The words of a stretch feed a suffix automaton.  Its states, linked from each
suffix to the next shorter one, form a tree, and every state carries the place
where it last ended.  Each appended word walks from its own state to the root
and recolours that path, as the access step of a link-cut tree does; the path
falls into few segments of one colour.  A segment whose earlier end lies no
farther back than its strings are long is a square: the same words twice in a
row.  Squares are then extended to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FIELDS = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "collapsed string")
#: Rows and characters that are handed back to Spark at a time.
BATCH_ROWS, BATCH_CHARS = 4096, 1 << 24


def suffix_automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Longest string and suffix link of every state, and the state of every prefix."""
    length, link, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new, at = len(length), last
        length.append(length[last] + 1)
        link.append(0)
        steps.append({})
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            old = steps[at][word]
            if length[old] > length[at] + 1:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[old])
                steps.append(dict(steps[old]))
                link[old] = split
                while at >= 0 and steps[at].get(word) == old:
                    steps[at][word] = split
                    at = link[at]
                old = split
            link[new] = old
        last = new
        prefixes.append(new)
    return length, link, prefixes


def _path_heads(length: list[int], link: list[int]) -> list[int]:
    """First state of the heavy path that each state of the link tree lies on."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy, head = [1] * len(link), [0] * len(link), list(range(len(link)))
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in order[1:]:
        if heavy[link[state]] == state and link[state]:
            head[state] = head[link[state]]
    return head


def squares(words: Sequence) -> Iterator[tuple[int, int]]:
    """``end`` and ``period`` of squares: the ``period`` words up to and with
    place ``end`` follow directly on the same words.

    Every square whose half is not itself a repetition is found.
    """
    length, link, prefixes = suffix_automaton(words)
    head = _path_heads(length, link)
    # Colours of each heavy path from its deep end to its head: (longest string, last end).
    colours: list[list[tuple[int, int]]] = [[] for _ in link]
    for end, state in enumerate(prefixes):
        while state > 0:
            top, reach, longest = head[state], length[state], 0
            segments = colours[top]
            while segments and longest < reach:
                longest, before = segments[-1]
                if end - before <= min(longest, reach):
                    yield end, end - before
                if longest > reach:
                    break
                segments.pop()
            segments.append((reach, end))
            state = link[top]


def runs_of(words: Sequence, least: int) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of all runs of at least ``least`` words."""
    found, reached = [], {}
    for end, period in squares(words):
        if reached.get(period, 0) > end:
            continue
        start, stop = end - 2 * period + 1, end + 1
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        reached[period] = stop
        if stop - start >= least:
            found.append((start, stop - start, period))
    return found


def repeated_stretches(words: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Stretches that hold every run of ``2 * window - 1`` words or more whole.

    At least half of a run comes back one period later, so each of its words
    lies in a window of words that is found twice in it.  The others part the
    text; what remains is looked at again until no word more drops out.
    """
    n = len(words)
    if n <= window:
        return []
    codes = np.zeros(n - window + 1, np.uint64)
    for i in range(window):
        codes = (codes ^ words[i:n - window + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
    at, stretch = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    while len(at):
        order = np.lexsort((codes[at], stretch))
        same = (codes[at[order[1:]]] == codes[at[order[:-1]]]) & (stretch[order[1:]] == stretch[order[:-1]])
        kept = np.sort(order[np.r_[same, False] | np.r_[False, same]])
        # Windows that overlap or touch belong to one stretch.
        parts = np.cumsum(np.r_[0, (np.diff(at[kept]) > window) | (np.diff(stretch[kept]) > 0)][:len(kept)])
        done = len(kept) == len(at) and (parts == stretch).all()
        at, stretch = at[kept], parts
        if done:
            break
    first = np.flatnonzero(np.r_[True, np.diff(stretch) > 0][:len(at)])
    last = np.r_[first[1:], len(at)][:len(first)] - 1
    return [(a, b + window) for a, b in zip(at[first].tolist(), at[last].tolist(), strict=True)]


def text_runs(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    """All runs of a text's words, by start, then period."""
    codes = np.fromiter(map(hash, words), np.int64, count=len(words)).view(np.uint64)
    return sorted(((low + start, length, period)
                   for low, high in repeated_stretches(codes, -(-least // 2))
                   for start, length, period in runs_of(words[low:high], least)),
                  key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat an earlier period of a run."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """Runs of at least ``least_words`` words in every document, and the text without them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of characters other than ASCII white space and compare exactly.
    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``
    counts words from 0; by start, then period) and ``collapsed``, the words
    joined by single spaces, where each run keeps its first period only.  A
    null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows and null ids come back as they are; an empty table gives no
    rows.  A task needs some 600 bytes for each word of the longest stretch
    that repeats itself, and few for any other word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = (text.as_py() or "").encode().split()
                runs = text_runs(words, least_words)
                rows.append((doc_id, len(words), [dict(zip(("start", "length", "period"), r, strict=True))
                                                  for r in runs], b" ".join(collapse(words, runs)).decode()))
                held += len(rows[-1][3])
                if len(rows) >= BATCH_ROWS or held >= BATCH_CHARS:
                    yield record(rows)
                    rows, held = [], 0
            if rows:
                yield record(rows)

    def record(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.list_(RUN), pa.string())
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                               ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FIELDS)
