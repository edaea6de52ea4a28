"""Documents that share most of their word n-grams, by vertical partitioning.

All n-grams stand in one global order, rare ones first.  Two documents whose
sets are similar enough share an n-gram within the first few of each, so only
documents that meet there are compared.  The order is cut into fragments; the
n-grams that two documents share are counted in each fragment on its own and the
counts summed per pair, so no task needs whole documents, and those that meet a
very common one are spread over as many tasks as there are fragments.

Groups are found without listing all their pairs.  Documents that meet at several
n-grams, always the same ones, meet once.  Where documents meet, each is first
compared with one of them only, another one each time.  Whatever has not become one
group by then is compared in full.

Every set also has a short sketch.  The bits in which two sketches differ
are never more than the n-grams that only one of the sets has, so most pairs that
are not similar enough are ruled out where they meet, before they become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import connected_components, stored

FRAGMENTS = 8
#: N-grams known to be common, at most.  They only improve the order.
COMMON_GRAMS = 1 << 20
#: N-grams that a task counts at a time, and how often one must occur among them to be reported.
COUNTED, REPORTED = 1 << 22, 3
#: Longs in the sketch of a set, and in the shorter one that is compared where sets meet.
SKETCH, SHORT = 32, 8
SKETCHES = pa.list_(pa.int64())


def gram_set(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of the ``words``-grams of a text, in ascending order.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  A text with fewer words is one n-gram; one without any has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, count=len(found))
    width = min(words, len(found))
    grams = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        grams = (grams ^ codes[i:len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def sketch(grams: np.ndarray) -> np.ndarray:
    """``SKETCH`` longs; a bit is set if an odd number of the n-grams fall on it."""
    odd = np.bincount((grams & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words: int, once: bool = True) -> Iterator[tuple]:
    """``doc_id``, set and a hash that stands for the set; equal sets ``once`` per task."""
    seen: set[int] = set()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            grams = gram_set(text.as_py(), words)
            node = xxhash.xxh64_intdigest(grams.tobytes())
            if not once or (len(grams) and node not in seen):
                seen.add(node)
                yield doc_id, grams, node


def _longs(**columns: list | np.ndarray) -> pa.RecordBatch:
    """Unsigned 64-bit values as longs of the same bits."""
    return pa.record_batch({name: pa.array(np.asarray(values, np.uint64).view(np.int64))
                            for name, values in columns.items()})


def measure_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size, hash and sketch of every document's set, and how common n-grams are, in one reading.

    Rows without a ``gram`` describe a document: ``doc_id``, ``node``,
    ``size``, ``sketch``.  The others give a ``gram`` and, as ``size``, how many sets of
    one task have it.  Every document is counted, but n-grams that are rare
    wherever they are counted are not reported.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, size = set(), [], 0
        for batch in batches:
            rows = [(grams, node) for _, grams, node in _sets([batch], words, once=False)]
            columns = _longs(node=[node for _, node in rows], size=[len(grams) for grams, _ in rows])
            yield pa.record_batch({"doc_id": batch["doc_id"], "node": columns["node"], "size": columns["size"],
                                   "gram": pa.nulls(len(rows), pa.int64()),
                                   "sketch": pa.array([sketch(grams) for grams, _ in rows], SKETCHES)})
            for grams, node in rows:
                if node not in seen:
                    seen.add(node)
                    held.append(grams)
                    size += len(grams)
                if size >= COUNTED:
                    yield often(held)
                    held, size = [], 0
        if held:
            yield often(held)

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        columns = _longs(size=counts[counts >= REPORTED], gram=grams[counts >= REPORTED])
        none = pa.nulls(columns.num_rows, pa.int64())
        return pa.record_batch({"doc_id": none, "node": none, "size": columns["size"], "gram": columns["gram"],
                                "sketch": pa.array([[]] * columns.num_rows, SKETCHES)})

    return docs.mapInArrow(run, "doc_id long, node long, size long, gram long, sketch array<long>")


def common_grams(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, in ascending order, and how common each is.

    They decide in what order n-grams are compared, never whether.
    """
    top = counts.groupBy("gram").agg(F.sum("size").alias("n")).orderBy(
        F.desc("n"), "gram").limit(COMMON_GRAMS).toArrow()
    grams = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], top["n"].to_numpy()[order]


def _frequency(grams: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How common each n-gram is; 0 for all that are not known to be."""
    known, counts = common
    if not len(known):
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, counts[at], 0)


def _similar_sizes(a: str, b: str, percent: int) -> Column:
    return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")


def _shortened(sketch: str) -> Column:
    """A sketch folded to ``SHORT`` longs; its bits are still odd or even counts."""
    return F.array(*(F.expr(" ^ ".join(f"{sketch}[{k}]" for k in range(i, SKETCH, SHORT))) for i in range(SHORT)))


def _similar_sketches(a: str, size_a: str, b: str, size_b: str, percent: int, longs: int = SKETCH) -> Column:
    """False only for sets whose sketches show that they are not similar enough."""
    differ = " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(longs))
    return F.expr(f"{100 + percent} * ({differ}) <= {100 - percent} * ({size_a} + {size_b})")


def meeting_places(first_grams: DataFrame) -> DataFrame:
    """Where sets meet: ``place`` and ``of``, each set once in a place.

    ``first_grams`` has ``gram``, ``node`` and ``size``.  N-grams at which the same
    sets meet are one place, so near copies do not meet again at each n-gram.
    Should different sets ever get the same place, they only meet more others.
    """
    here = Window.partitionBy("gram")
    of = F.struct("node", "size")
    return (first_grams.select(of.alias("of"), F.min("node").over(here).alias("low"),
                               F.max("node").over(here).alias("high"),
                               F.sum(F.shiftright("node", 32)).over(here).alias("total"))
            .where("low <> high").select(F.xxhash64("low", "high", "total").alias("place"), "of")
            .repartition("place").distinct())


def compare_fragments(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """``pairs`` with ``shared`` and ``other``: n-grams of both sets, and of only one.

    ``segments`` holds the n-grams of each ``node`` in each ``fragment`` of the
    global order.  Fragments that it lacks are not counted.
    """
    side = lambda name: segments.select(F.col("node").alias(name), "fragment", F.col("grams").alias(f"of_{name}"))
    count = lambda n: F.max(n).alias(n)
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("b"), "b").join(side("a"), ["a", "fragment"])
            .select(*pairs.columns, "fragment", both.alias("shared"),
                    (F.size("of_a") + F.size("of_b") - 2 * both).alias("other"))
            .groupBy(*pairs.columns, "fragment").agg(count("shared"), count("other"))
            .groupBy(*pairs.columns).agg(F.sum("shared").alias("shared"), F.sum("other").alias("other")))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents link when ``100 * shared >= percent * all`` distinct n-grams of
    ``words`` words.  Returns one row per input row: ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest doc_id that links lead to.  A null or
    blank text has no n-grams and stays alone.  Repeated rows come back as they
    are; a row with a null doc_id takes the group of its text, if another row
    names it.  An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    measured = stored(measure_sets(docs, words), "jaccard")
    sets = measured.where("gram IS NULL").drop("gram")
    common = docs.sparkSession.sparkContext.broadcast(common_grams(measured.where("gram IS NOT NULL")))

    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, grams, node in _sets(batches, words):
            size = len(grams)
            order = np.lexsort((grams, _frequency(grams, common.value)))
            first = grams[order[:size + 1 + (-percent * size) // 100]]
            yield _longs(gram=first, node=np.full(len(first), node, np.uint64), size=np.full(len(first), size))

    def cut(fragments: range) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, grams, node in _sets(batches, words):
                rare = (grams >> np.uint64(32)) * np.uint64(FRAGMENTS - 1) >> np.uint64(32)
                fragment = np.where(_frequency(grams, common.value) > 0, FRAGMENTS - 1, rare)
                keys = _longs(node=[node] * len(fragments), fragment=fragments)
                yield pa.record_batch({"node": keys["node"], "fragment": keys["fragment"], "grams": pa.array(
                    [grams[fragment == i].view(np.int64) for i in fragments], pa.list_(pa.int64()))})
        return run

    def texts(nodes: DataFrame) -> DataFrame:
        ids = stored(named.join(nodes.distinct(), "node").select(F.col("id").alias("doc_id")), "jaccard")
        return docs.join(ids, "doc_id", "left_semi")

    def segments(nodes: DataFrame, fragments: range) -> DataFrame:
        return stored(texts(nodes).mapInArrow(
            cut(fragments), "node long, fragment long, grams array<long>"), "jaccard")

    here = Window.partitionBy("place")
    meetings = meeting_places(docs.mapInArrow(first_grams, "gram long, node long, size long"))
    meetings = stored(meetings.select(
        "place", "of", F.min_by("of", F.xxhash64("of.node", "place")).over(here).alias("first")), "jaccard")
    named = sets.groupBy("node").agg(F.min("doc_id").alias("id"))
    sketches = stored(sets.select("node", "sketch").join(meetings.select("of.node").distinct(), "node", "left_semi")
                      .dropDuplicates(["node"]), "jaccard")
    sketch_of = lambda node: sketches.select(F.col("node").alias(node), F.col("sketch").alias(f"sketch_{node}"))

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs that are similar enough.

        Most of the others differ too much in their sketches or, if the sets are
        large, in the first fragment already.
        """
        likely = stored(pairs.distinct().join(sketch_of("a"), "a").join(sketch_of("b"), "b").where(
            _similar_sketches("sketch_a", "size_a", "sketch_b", "size_b", percent)).select(*pairs.columns), "jaccard")
        large = likely.where(f"size_a + size_b > {128 * SKETCH}")
        heads = segments(large.select(F.explode(F.array("a", "b")).alias("node")), range(1))
        near = stored(compare_fragments(large, heads).where(
            f"{100 + percent} * other <= {100 - percent} * (size_a + size_b)").select(*pairs.columns).union(
            likely.where(f"size_a + size_b <= {128 * SKETCH}")), "jaccard")
        whole = segments(near.select(F.explode(F.array("a", "b")).alias("node")), range(FRAGMENTS))
        return stored(compare_fragments(near, whole).where(f"100 * shared >= {percent} * (shared + other)")
                      .select("a", "b"), "jaccard")

    def pair(a: str, b: str) -> list[Column]:
        return [F.col(f"{a}.node").alias("a"), F.col(f"{a}.size").alias("size_a"),
                F.col(f"{b}.node").alias("b"), F.col(f"{b}.size").alias("size_b")]

    with_first = links(meetings.where("of <> first").where(_similar_sizes("first.size", "of.size", percent))
                       .select(*pair("first", "of")))
    groups = stored(connected_components(with_first), "jaccard")
    apart = meetings.where("of <> first").join(groups, F.col("of.node") == F.col("node"), "left").select(
        "place", "of", F.coalesce("component", "of.node").alias("part"))
    apart = stored(apart.select("*", F.min("part").over(here).alias("low"), F.max("part").over(here).alias("high"))
                   .where("low <> high").select("place", "of", "part")
                   .join(sketches, F.col("of.node") == F.col("node")).select(
                       "place", "of", "part", _shortened("sketch").alias("short")), "jaccard")
    others = links(apart.join(apart.toDF("place", "other", "other_part", "other_short"), "place").where(
        "of.node < other.node AND part <> other_part").where(_similar_sizes("of.size", "other.size", percent))
        .where(_similar_sketches("short", "of.size", "other_short", "other.size", percent, SHORT))
        .select(*pair("of", "other")))
    name = lambda c: named.select(F.col("node").alias(c), F.col("id").alias(f"id_{c}"))
    found = connected_components(with_first.union(others).join(name("a"), "a").join(name("b"), "b")
                                 .select("id_a", "id_b"))
    placed = stored(named.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "node", F.coalesce("component", "id").alias("component_id")), "jaccard")
    return sets.join(placed, "node").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
