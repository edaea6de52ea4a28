"""Language identification by known words, then ever shorter letter groups.

The model holds how often each known word occurs per language, and the same
for letter groups of four letters down to one.  A word that the model knows
is scored by its own log frequencies; an unseen one by letter groups, falling
back from four letters to one until a group is known.  The language with the
largest sum wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GROUP = 4
#: Bound on what the model learns from; it keeps all that it finds there.
DOCS_PER_LANGUAGE = 1000
#: Counted or scored words that a task remembers.
MEMORY = 1 << 18
#: Added to each count, so that a word missing in a language is not impossible there.
UNSEEN = 0.5
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies per language of words and letter groups.

    ``words`` and ``groups`` number their entries.  Entry ``i`` was seen in the
    languages ``places[starts[i]:starts[i + 1]]``, and ``gains`` holds how far
    that lifts its log frequency there above that of an entry never seen, which
    is in ``bases`` (words first, then groups).
    """

    languages: list[str]
    words: dict[str, int]
    groups: dict[str, int]
    starts: np.ndarray
    places: np.ndarray
    gains: np.ndarray
    bases: np.ndarray

    def lines(self, word: str) -> tuple[int, ...]:
        """Lines that score ``word``: its own, or those of the longest known
        letter groups that follow each other in it."""
        if word in self.words:
            return (self.words[word],)
        marked, found, at = f"^{word}$", [], 0
        while at < len(marked):
            for size in range(LONGEST_GROUP, 0, -1):
                line = self.groups.get(marked[at:at + size])
                if line is not None:
                    found.append(line)
                    break
            at += size
        return tuple(found)

    def predict(self, texts: Iterator[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its probability (0 to 1) of each text."""
        seen = _Seen(self)
        for text in texts:
            words = WORD.findall((text or "").lower())
            if not self.languages or not any(map(str.isalpha, chain.from_iterable(words))):
                yield UNKNOWN, 0.0
                continue
            if len(seen) > MEMORY:
                seen.clear()
            lines = list(map(seen.__getitem__, words))
            sizes = np.fromiter(map(len, lines), np.int64, len(lines))
            flat = np.fromiter(chain.from_iterable(lines), np.int64, sizes.sum())
            share = np.repeat(1 / np.maximum(sizes, 1), sizes)
            whole = share[flat < len(self.words)].sum()
            first, seen_in = self.starts[flat], self.starts[flat + 1] - self.starts[flat]
            at = np.arange(seen_in.sum()) + np.repeat(first - np.cumsum(seen_in) + seen_in, seen_in)
            total = np.bincount(self.places[at], self.gains[at] * np.repeat(share, seen_in), len(self.languages))
            total += whole * self.bases[0] + (share.sum() - whole) * self.bases[1]
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            yield self.languages[best], float(odds[best] / odds.sum())


class _Seen(dict):
    """The lines of each word that was asked for."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = lines = self.model.lines(word)
        return lines


def letter_groups(word: str) -> Iterator[str]:
    """All groups of one to four neighbouring letters, with marks at the word's ends."""
    marked = f"^{word}$"
    return (marked[i:i + size] for size in range(1, LONGEST_GROUP + 1) for i in range(len(marked) - size + 1))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and letter groups by language, in parts of bounded size."""

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, found in words.items():
            groups: Counter[str] = Counter()
            for word, n in found.items():
                for group in letter_groups(word):
                    groups[group] += n
            for whole, part in ((True, found), (False, groups)):
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(part), pa.string()), "whole": pa.array([whole] * len(part)),
                    "entry": pa.array(list(part), pa.string()), "n": pa.array(list(part.values()), pa.int64())})
        words.clear()

    words: dict[str, Counter[str]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            words.setdefault(lang, Counter()).update(WORD.findall(text.as_py().lower()))
            if sum(map(len, words.values())) > MEMORY:
                yield from counted()
    yield from counted()


def learn_languages(docs: DataFrame, learn_from: Column | None = None,
                    docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Count words and letter groups per ``lang`` in a sample of ``docs``.

    Learns from rows with a text and a language for which ``learn_from``
    holds: at most about ``docs_per_language`` different texts of each
    language, chosen by a hash of the text.  Keeps every word and group of
    theirs, so a large language crowds out nothing of a small one.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    if learn_from is not None:
        rows = rows.where(learn_from)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, *(np.empty(0),) * 4)
    share = F.create_map(*(x for k, n in sizes.items()
                           for x in (F.lit(k), F.lit(min(1.0, docs_per_language / n)))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    seen = (sample.select("lang", "text").distinct()
            .mapInArrow(_count_entries, "lang string, whole boolean, entry string, n long")
            .groupBy("whole", "entry", "lang").agg(F.sum("n").alias("n"))
            .toArrow().to_pandas().sort_values(["whole", "entry", "lang"], ascending=[False, True, True]))
    new = (seen["entry"].ne(seen["entry"].shift()) | seen["whole"].ne(seen["whole"].shift())).to_numpy(bool)
    entries, whole = seen["entry"].to_numpy()[new], seen["whole"].to_numpy(bool)
    places, n = np.searchsorted(languages, seen["lang"].to_numpy(str)), seen["n"].to_numpy(float)
    n_words = int((new & whole).sum())
    bases = []
    for kind, size in ((whole, n_words), (~whole, len(entries) - n_words)):
        total = np.bincount(places[kind], n[kind], len(languages)) + UNSEEN * size
        bases.append(np.log(UNSEEN / np.maximum(total, 1)))
    return LanguageModel(
        languages, {w: i for i, w in enumerate(entries[:n_words])},
        {g: i for i, g in enumerate(entries[n_words:], n_words)},
        np.append(np.flatnonzero(new), len(seen)), places, np.log1p(n / UNSEEN), np.array(bases))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    Reads the whole text and nothing else.  A text that is null or has no
    letter is ``und`` with score 0, as is every text under a model that has
    learnt no language.  Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.predict(t.as_py() for t in batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "lang_pred": pa.array([x[0] for x in found], pa.string()),
                                   "score": pa.array([x[1] for x in found], pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
