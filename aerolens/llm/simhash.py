"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Two fingerprints link when they differ in at most ``radius``
bits.  Cutting the 64 bits into ``radius + 1`` blocks makes linked fingerprints
agree on one block at least, so only fingerprints that share a block meet.
Those are sorted by Gray rank, which puts similar bit patterns side by side,
and indexed as a tree: an upper node holds the bits that all fingerprints
below it share, its children only what they share beyond that.  A search adds
up the differences on its way down and leaves a whole group as soon as they
exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import connected_components, stored

SEED = 42
BITS = 64
#: A block shared by more fingerprints than this is cut into smaller ones.
MAX_BUCKET = 1 << 14
FANOUT = 8
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the whole text; 0 for a text without words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles),
                         "<u8", count=max(1, len(words) - shingle_words + 1))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]),
                                np.uint64, count=batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "fingerprint": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def gray_rank(words: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray-code sequence."""
    rank = words.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(words: np.ndarray, bucket: np.ndarray, radius: int,
               chunk: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j with the same bucket and at most ``radius`` differing bits.

    ``words`` are sorted by bucket, then Gray rank.  Yields the pairs of some
    searched positions at a time, which bounds the memory.
    """
    n = len(words)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[first, n])
    place = np.arange(n) - np.repeat(first, sizes)
    starts, shared, width = [np.arange(n)], [np.full(n, ALL)], 1
    while width < sizes.max():
        width *= FANOUT
        starts.append(np.flatnonzero(place % width == 0))
        shared.append(~(np.bitwise_and.reduceat(words, starts[-1])
                        ^ np.bitwise_or.reduceat(words, starts[-1])))
    ends = [np.r_[s[1:], n] for s in starts]
    top = len(starts) - 1
    parents = [np.searchsorted(starts[i + 1], starts[i], "right") - 1 for i in range(top)]
    own = [shared[i] & ~shared[i + 1][parents[i]] for i in range(top)] + [shared[top]]
    children = [None] + [np.searchsorted(starts[i - 1], np.c_[starts[i], ends[i]])
                         for i in range(1, top + 1)]
    roots = np.repeat(np.arange(len(first)), sizes)
    for at in range(0, n, chunk):
        query = np.arange(at, min(at + chunk, n))
        node, apart = roots[query], np.zeros(len(query), np.uint8)
        for level in range(top, -1, -1):
            if level < top:
                low, high = children[level + 1][node].T
                many = high - low
                query, apart = np.repeat(query, many), np.repeat(apart, many)
                node = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
            differ = (words[query] ^ words[starts[level][node]]) & own[level][node]
            apart = apart + np.bitwise_count(differ)
            keep = (apart <= radius) & (ends[level][node] > query + 1)
            query, node, apart = query[keep], node[keep], apart[keep]
        yield query, node


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label of their group, in place."""
    while True:
        high, low = np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        if (high == low).all():
            return
        np.minimum.at(labels, high, low)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _bucket_links(words: np.ndarray, ids: np.ndarray, bucket: np.ndarray,
                  radius: int) -> pa.RecordBatch:
    """Links that join each group of near fingerprints of one bucket."""
    _, bucket, sizes = np.unique(bucket, return_inverse=True, return_counts=True)
    many = np.flatnonzero(sizes[bucket] > 1)
    many = many[np.lexsort((gray_rank(words[many]), bucket[many]))]
    words, ids, bucket = words[many], ids[many], bucket[many]
    labels = np.arange(len(words))
    if len(words):
        for a, b in near_pairs(words, bucket, radius):
            merge_labels(labels, a, b)
    linked = labels != np.arange(len(labels))
    return pa.record_batch({"a": pa.array(ids[linked]), "b": pa.array(ids[labels[linked]])})


def _blocks(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` runs of its free bits added in turn."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << i for i in free[low:high])
            for low, high in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` between ids, enough to connect all near fingerprints.

    ``prints`` has one ``id`` per distinct ``fingerprint``.  Fingerprints meet
    where they share a block of bits.  While a block value is shared by more
    than ``max_bucket`` of them, its other bits are cut into blocks in the
    same way, one of which linked fingerprints must share as well.  Distinct
    fingerprints have at most 2**n values over n free bits, so this ends, and
    no task ever holds an unbounded group.
    """
    masks = _blocks(0, radius + 1)
    deal = lambda df, sets: df.withColumn("mask", F.explode(sets)).withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    longs = lambda found: F.array(*(F.lit(_signed(m)).cast("long") for m in found))
    rows, done = deal(prints.select("id", "fingerprint"), longs(masks)), []
    while True:
        full = stored(rows.groupBy("mask", "value").count().where(F.col("count") > max_bucket)
                      .select("mask", "value"), "simhash")
        if full.isEmpty():
            break
        done.append(rows.join(full, ["mask", "value"], "left_anti"))
        finer = F.create_map(*(x for m in masks for x in (
            F.lit(_signed(m)).cast("long"), longs(_blocks(m, radius + 1)))))
        rows = deal(rows.join(full, ["mask", "value"], "left_semi")
                    .select("id", "fingerprint", finer[F.col("mask")].alias("sets")),
                    F.col("sets")).drop("sets")
        rows = stored(rows, "simhash")
        masks = sorted({x for m in masks for x in _blocks(m, radius + 1)})
    for other in done:
        rows = rows.unionByName(other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 4
        for batch in batches:
            new = [batch[c].to_numpy() for c in ("mask", "value", "fingerprint", "id")]
            kept = [np.concatenate(x) for x in zip(kept, new, strict=True)]
            if len(kept[0]) >= 4 * max_bucket:
                last = np.flatnonzero((kept[0] != kept[0][-1]) | (kept[1] != kept[1][-1]))
                cut = last[-1] + 1 if len(last) else 0
                yield search([x[:cut] for x in kept])
                kept = [x[cut:] for x in kept]
        yield search(kept)

    def search(cols: list[np.ndarray]) -> pa.RecordBatch:
        mask, value, word, ids = cols
        new = np.r_[True, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])][:len(mask)]
        return _bucket_links(word.view(np.uint64), ids, np.cumsum(new), radius)

    return (rows.select("mask", "value", "fingerprint", "id").repartition("mask", "value")
            .sortWithinPartitions("mask", "value").mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints link, directly or in steps.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest doc_id of the group) and ``copies`` (the
    documents with the same fingerprint).  A null or empty text has
    fingerprint zero and links like any other; other columns are ignored; an
    empty table gives no rows.  Rows with a null doc_id come back with the
    group that their text belongs to.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")), "simhash")
    groups = connected_components(
        fingerprint_links(distinct.where("id IS NOT NULL"), radius))
    named = stored(distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", "copies", F.coalesce("component", "id").alias("component_id")), "simhash")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "copies")
