"""Toxicity by compression distance.

There are two zstandard dictionaries: one holds all words that mark toxic
documents, one is trained on ordinary text.  Every word of a document is a
window that is compressed with either.  How short it gets with the one and with the other
was seen more or less often in toxic documents, which weighs it; the heaviest
windows make the document's score, and a logistic curve fitted on labelled
documents turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import stored

#: Bounds on what the model learns from and on its size.
DOCS_PER_CLASS = 5000
ORDINARY_WORDS = 50_000
ORDINARY_BYTES = 32_768
#: A word marks toxic documents if it is in this many of them and its share
#: there exceeds that in ordinary ones by so many standard errors.
LEAST_DOCS = 3
LEAST_ERRORS = 5.0
HEAVIEST = 3
#: Zstandard leaves up to 63 letters as they are; a widened window is shorter.
LONGEST_WINDOW = 28
#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Lengths of the windows there, in characters.
UNSPACED_WINDOWS = (2, 4)
#: Scored windows that a task remembers.
MEMORY = 1 << 18
MARKS = b".,;:!?%&$#*|()[]\"'"
#: Any fixed change of all byte values will do here.
PARTNER = bytes((b * 167 + 13) % 256 for b in range(256))

Cell = tuple[int, int, int]


def windows(text: str | None) -> set[bytes]:
    """The distinct words of a text, in lower case and without outer marks.

    Runs in scripts without spaces give every few neighbouring characters, and
    other long runs give overlapping parts, so all of the text is in a window.
    """
    text, found = (text or "").lower(), set()
    if not text.isascii():
        for run in set(UNSPACED.findall(text)):
            found.update(run[i:i + n].encode() for n in UNSPACED_WINDOWS for i in range(max(1, len(run) - n + 1)))
        text = UNSPACED.sub(" ", text)
    step = LONGEST_WINDOW // 2
    for word in {w.strip(MARKS) for w in text.encode(errors="replace").split()}:
        if len(word) <= LONGEST_WINDOW:
            found.add(word)
        else:
            found.update(word[i:i + LONGEST_WINDOW] for i in range(0, len(word) - step, step))
    found.discard(b"")
    return found


def widen(word: bytes) -> bytes:
    """Each byte of the spaced word followed by its partner.

    A window of a few bytes is hardly longer than what a compressed frame
    needs at least; at twice the length a match shows.
    """
    word = b" %s " % word
    out = bytearray(2 * len(word))
    out[::2], out[1::2] = word, word.translate(PARTNER)
    return bytes(out)


def _compressor(dictionary: bytes, kind: int) -> zstd.ZstdCompressor:
    """Matches only: letters that no match covers are stored as they are.

    In a dictionary of whole words, the longest match is looked for.
    """
    whole = kind == zstd.DICT_TYPE_RAWCONTENT
    bits = max(12, len(dictionary).bit_length() + 1) if whole else 12
    return zstd.ZstdCompressor(
        dict_data=zstd.ZstdCompressionDict(dictionary, dict_type=kind),
        compression_params=zstd.ZstdCompressionParameters(
            compression_level=-1, strategy=zstd.STRATEGY_LAZY2 if whole else zstd.STRATEGY_FAST,
            target_length=1, window_log=10, hash_log=bits, chain_log=bits, search_log=9, min_match=6, format=zstd.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False))


def word_dictionary(words: list[bytes]) -> tuple[bytes, int]:
    """A dictionary that holds each of these words, and its kind."""
    return b"".join(map(widen, words)).rjust(8), zstd.DICT_TYPE_RAWCONTENT


def train_dictionary(counts: list[tuple[bytes, int]], size: int) -> tuple[bytes, int]:
    """A dictionary for text with these words, and its kind.

    Samples are drawn from the words by their counts.  Where they are too few
    for training, the words themselves are the dictionary.
    """
    if not counts:
        return word_dictionary([])
    words = [widen(w) for w, _ in counts]
    odds = np.array([n for _, n in counts], float)
    draw = np.random.default_rng(7).choice(len(words), (4000, 8), p=odds / odds.sum())
    try:
        trained = zstd.train_dictionary(size, [b"".join(words[i] for i in row) for row in draw])
        return trained.as_bytes(), zstd.DICT_TYPE_FULLDICT
    except zstd.ZstdError:
        return b"".join(words[::-1])[-size:].rjust(8), zstd.DICT_TYPE_RAWCONTENT


@dataclass
class ToxicityModel:
    """Two dictionaries, the weight of each pair of lengths, and the curve."""

    toxic: tuple[bytes, int]
    ordinary: tuple[bytes, int]
    weights: dict[Cell, float] = field(default_factory=dict)
    slope: float = 0.0
    offset: float = 0.0

    def cells(self, texts: Iterable[str | None]) -> Iterator[set[Cell]]:
        """Per text, the lengths of its windows: as they are and with either dictionary."""
        toxic, ordinary = _compressor(*self.toxic), _compressor(*self.ordinary)
        frame = len(toxic.compress(b""))
        seen: dict[bytes, Cell] = {}
        for text in texts:
            words = windows(text)
            if len(seen) > MEMORY:
                seen.clear()
            for word in words.difference(seen):
                wide = widen(word)
                short = len(toxic.compress(wide))
                seen[word] = ((len(wide), short, len(ordinary.compress(wide)))
                              if short < len(wide) + frame else (0, 0, 0))
            yield {seen[w] for w in words}

    def evidence(self, texts: Iterable[str | None]) -> Iterator[float]:
        """Sum of the heaviest windows' weights, per text."""
        for cells in self.cells(texts):
            yield sum(sorted((self.weights.get(c, 0.0) for c in cells), reverse=True)[:HEAVIEST])

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * evidence + self.offset))))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through labelled evidence."""
    scale = max(1.0, float(np.abs(x).max()))
    rows, w = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -50, 50)))
        slope = rows.T @ (p - y) + 1e-3 * w
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
    return float(w[0] / scale), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   docs_per_class: int = DOCS_PER_CLASS) -> ToxicityModel:
    """Train dictionaries and thresholds on documents labelled ``toxic`` 0 or 1.

    Learns from labels for which ``learn_from`` (a condition on ``doc_id``)
    holds, about ``docs_per_class`` of each class, chosen by a hash of the id.
    Without labels of both classes every document scores one half.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "toxic IN (0, 1) AND doc_id IS NOT NULL")
    if learn_from is not None:
        labels = labels.where(learn_from)
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    blank = ToxicityModel(word_dictionary([]), word_dictionary([]))
    if len(sizes) < 2:
        return blank
    share = F.when(F.col("toxic") == 1, docs_per_class / sizes[1]).otherwise(docs_per_class / sizes[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("text", "toxic"), "toxicity")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                found = list(windows(text.as_py()))
                yield pa.record_batch({"word": pa.array(found, pa.binary()),
                                       "toxic": pa.array([toxic.as_py()] * len(found), pa.int32())})

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return blank
    n, m = totals[1], totals[0]
    counts = stored(sample.mapInArrow(words, "word binary, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")), "toxicity")
    rate = (F.col("t") + F.col("o")) / (n + m)
    errors = (F.col("t") / n - F.col("o") / m) / F.sqrt(rate * (1 - rate) * (1 / n + 1 / m) + 1e-12)
    marking = counts.where((F.col("t") >= LEAST_DOCS) & (errors >= LEAST_ERRORS)).orderBy(
        errors, "word").collect()
    common = counts.where("o > 0").orderBy(F.desc("o"), "word").limit(ORDINARY_WORDS).collect()
    model = ToxicityModel(
        word_dictionary([bytes(r["word"]) for r in marking]),
        train_dictionary([(bytes(r["word"]), r["o"]) for r in common], ORDINARY_BYTES))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.cells(t.as_py() for t in batch["text"])
            rows = [(*c, t.as_py()) for cs, t in zip(found, batch["toxic"], strict=True) for c in cs]
            yield pa.record_batch([pa.array(x, pa.int32()) for x in zip(*rows, strict=True)]
                                  if rows else [pa.array([], pa.int32())] * 4,
                                  ["plain", "short", "other", "toxic"])

    seen = sample.mapInArrow(lengths, "plain int, short int, other int, toxic int").groupBy(
        "plain", "short", "other").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    few = 0.1  # of the toxic documents, and as large a share of the others, beside those counted
    model.weights = {(r["plain"], r["short"], r["other"]):
                     math.log((r["t"] + few) / (n + 2 * few))
                     - math.log((r["o"] + few * m / n) / (m + 2 * few * m / n))
                     for r in seen.collect()}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({
                "x": pa.array(list(model.evidence(t.as_py() for t in batch["text"])), pa.float64()),
                "toxic": batch["toxic"]})

    known = sample.mapInArrow(weigh, "x double, toxic int").toPandas()
    model.slope, model.offset = _fit_curve(known["x"].to_numpy(), known["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) per document.

    Reads the whole text and nothing else.  A null or empty text, or one
    without words, scores as text without any evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(x) for x in model.evidence(t.as_py() for t in batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "score": pa.array(found, pa.float64()),
                                   "predicted": pa.array([int(x >= 0.5) for x in found], pa.int32())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int")
