"""Text quality without labels: heuristics vote, a linear scorer generalises.

Simple labellers look at a text and vote good, bad or neither.  Expectation
maximisation estimates from their agreement alone how far each can be trusted,
which gives every combination of votes a probability of good text.  With these
as labels, a linear scorer over hashed words and word shapes is trained; it
scores every document, those that no labeller has an opinion on as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import stored

#: Bounds on what the scorer learns from and on its size.
SAMPLE_DOCS = 10_000
FEATURES = 1 << 16
#: Hashed words that a task remembers.
MEMORY = 1 << 18
GOOD, BAD, NEITHER = 1, 0, -1
LETTERS, DIGITS, REPEATED = map(re.compile, (r"[^\W\d_]+", r"\d+", r"(.)\1+"))


def votes(text: Column) -> Column:
    """One vote per labeller on a text, as an array.

    They look at odd marks among the characters, odd marks at words, capitals,
    words that repeat the one before, the variety of words, repeated lines, and
    sentence ends.  Most only speak up about bad text.
    """
    words, lines = F.split(F.trim(text), r"\s+"), F.split(F.trim(text), r"\n+")
    # Deleting runs of all other characters counts single ones without listing them.
    per_char = lambda others: F.char_length(F.regexp_replace(text, others, "")) / F.greatest(F.char_length(text), F.lit(1))
    per_word = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.size(words)
    distinct = lambda parts: F.size(F.array_distinct(parts)) / F.size(parts)
    usual = r"\p{L}\p{N}\s.,;:'’\"?()-"
    marks = per_char(f"[{usual}]++")
    bad = lambda condition: F.when(condition, BAD)
    return F.array(*(F.coalesce(vote, F.lit(NEITHER)) for vote in (
        F.when(marks <= 0.01, GOOD).when(marks > 0.04, BAD),
        bad(per_word(f"[^{usual}]++") > 0.2),
        bad(per_char(r"\P{Lu}++") > 0.3),
        bad(per_word(r"(?<!\S)(\S++)(?=\s+\1(?!\S))") > 0.1),
        bad(distinct(words) < 0.15),
        bad(distinct(lines) < 0.5),
        F.when(per_word(r"[.?!](?<=\p{L}.)(?:\s|$)").between(0.02, 0.5), GOOD))))


def weigh_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of good text for each distinct combination of votes.

    Expectation maximisation over two classes in which labellers vote
    independently, starting from the majority.
    """
    seen = np.stack([patterns == v for v in (BAD, GOOD, NEITHER)], axis=2).astype(float)
    lead = (patterns == GOOD).sum(axis=1) - (patterns == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(-2.0 * lead))
    for _ in range(rounds):
        logs = []
        for share in (1 - good, good):
            weight = share * counts
            rates = np.einsum("p,pjv->jv", weight, seen) + 0.1
            logs.append(np.einsum("pjv,jv->p", seen, np.log(rates / rates.sum(axis=1, keepdims=True)))
                        + np.log(weight.sum() + 1))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def shape(word: str) -> str:
    """The word with one letter for all its letters and one digit for its digits."""
    word = DIGITS.sub("0", LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word))
    return REPEATED.sub(r"\1\1", word)


def hashed(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Feature numbers of each text: of its words and of their shapes."""
    seen: dict[str, tuple[int, int]] = {}
    for text in texts:
        words = (text or "").split()
        if len(seen) > MEMORY:
            seen.clear()
        for word in set(words).difference(seen):
            seen[word] = (crc32(word.lower().encode()) % FEATURES,
                          crc32(b" " + shape(word).encode()) % FEATURES)
        yield np.array([seen[w] for w in words], np.int64).ravel()


@dataclass
class QualityModel:
    """A weight per hashed feature; a text scores the mean over its own."""

    weights: np.ndarray
    offset: float

    def score(self, features: np.ndarray) -> float:
        total = self.offset + (self.weights[features].mean() if len(features) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def learn_quality(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Estimate the labellers on all documents and train the scorer on some.

    The votes of every non-null text are counted.  The scorer sees about
    ``sample_docs`` of them, chosen by a hash of the text.  Without any text
    every document scores one half.
    """
    texts = docs.where("text IS NOT NULL").select("text")
    voted = stored(texts.select(F.xxhash64("text").alias("key"), votes(F.col("text")).alias("votes")), "quality")
    tally = voted.groupBy("votes").count().collect()
    if not tally:
        return QualityModel(np.zeros(FEATURES), 0.0)
    counts = np.array([r["count"] for r in tally], float)
    good = weigh_votes(np.array([r["votes"] for r in tally]), counts)
    labels = {tuple(r["votes"]): p for r, p in zip(tally, good, strict=True)}
    share = min(1.0, sample_docs / counts.sum()) * (1 << 20)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hashed(t.as_py() for t in batch["text"])
            # A very long text adds each feature once for its count, so its row stays small.
            rows = [np.unique(f, return_counts=True) for f in found]
            yield pa.record_batch({
                "feature": pa.array([f for f, _ in rows], pa.list_(pa.int64())),
                "times": pa.array([n / n.sum() for _, n in rows], pa.list_(pa.float64())),
                "votes": batch["votes"]})

    rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share).select(
        "text", votes(F.col("text")).alias("votes")).mapInArrow(
        features, "feature array<long>, times array<double>, votes array<int>").toArrow()
    return _fit(rows, labels)


def _fit(rows: pa.Table, labels: dict[tuple, float]) -> QualityModel:
    """Logistic regression on soft labels by gradient steps scaled per feature."""
    target = np.array([labels[tuple(v)] for v in rows["votes"].to_pylist()])
    lists = rows["feature"].combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    feature = lists.flatten().to_numpy()
    times = rows["times"].combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(target)), size)
    weights, offset, pace = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-8)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, times * weights[feature], len(target)) + offset, -50, 50)))
        miss = p - target
        slope = np.bincount(feature, times * miss[row], FEATURES) + 1e-4 * weights
        pace += slope ** 2
        weights -= slope / np.sqrt(pace)
        offset -= miss.mean()
    return QualityModel(weights, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``keep`` (from 0.5 on) of every document.

    A null, empty or blank text scores zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(f) if len(f) else 0.0
                      for f in hashed(t.as_py() for t in batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64()),
                                   "keep": pa.array([s >= 0.5 for s in scores], pa.bool_())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, keep boolean")
