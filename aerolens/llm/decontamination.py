"""Find benchmark items in documents, copied or slightly changed.

Where a document shares a run of five words with an item, windows as long as
the item are laid over it so that the two runs meet.  No other window can be
similar enough.  Each window gets a SimHash fingerprint.  Fingerprints are cut
into four blocks; two of them within the radius differ by at most a quarter of
it in one block, so looking every block up with that many changed bits finds
all of them.  What is found is verified by the exact similarity of shingles,
weighted by how often they occur.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.fingerprints import SHINGLE_WORDS, let, shingle_hashes
from aerolens.llm.tables import stored

SIMILARITY = 0.8
#: Four blocks of 16 bits: one differs in at most three bits up to 15 in all.
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 16
#: Shingles of items that are sent to the tasks at a time (16 bytes each and a
#: few more for the places where they occur).
SHINGLES_AT_ONCE = 500_000


def plain_words(text: Column) -> Column:
    """Letters and digits in lower case, cut into words at everything else."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def simhash(found: Column) -> Column:
    """64-bit SimHash of words: a bit is set where more than half of their hashes have it."""
    return let(F.transform(found, lambda w: F.xxhash64(w)), lambda hashes: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: F.when(
            2 * F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1)) > F.size(hashes),
            bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(bits)))


def numbered_shingles(found: Column) -> Column:
    """Shingle hashes, each mixed with how many equal ones stand before it.

    As a set, these weigh every shingle by the number of times it occurs.
    """
    return let(shingle_hashes(found), lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(
        h, F.size(F.filter(F.slice(hashes, 1, i), lambda x: x == h)))))


def _lookups(prints: DataFrame, flips: int) -> DataFrame:
    """A row for every block of ``fingerprint`` with up to ``flips`` bits changed."""
    masks = [sum(1 << b for b in bits) for n in range(flips + 1)
             for bits in combinations(range(BLOCK_BITS), n)]
    return prints.withColumn("block", F.explode(F.array(*map(F.lit, range(BLOCKS))))).withColumn(
        "flip", F.explode(F.array(*map(F.lit, masks)))).withColumn(
        "value", F.expr(f"shiftright(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} ^ flip")
    ).drop("flip")


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that documents contain, whole or nearly so.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``start_word`` (the place of the most similar window, counted from 0) and
    ``similarity``.  An item of fewer than five words is one shingle, found
    only in documents that have no other words.  Null and empty texts and
    items match nothing; repeated rows give one result; other columns are
    ignored.
    """
    items = stored(
        items.select("item_id", plain_words(F.col("text")).alias("words")).where("size(words) > 0")
        .select("item_id", "words", simhash(F.col("words")).alias("fingerprint"),
                numbered_shingles(F.col("words")).alias("shingles")), "leaks")
    places = stored(
        items.select(F.size("words").alias("length"),
                     F.posexplode(shingle_hashes(F.col("words"))).alias("offset", "shingle"))
        .groupBy("shingle").agg(F.collect_set(F.struct("length", "offset")).alias("places")), "leaks")
    blocks = max(1, -(-places.count() // SHINGLES_AT_ONCE))
    runs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", plain_words(F.col("text")).alias("words")).where("size(words) > 0").select(
        "doc_id", "words", F.explode(F.sequence(
            F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))).alias("at")).withColumn(
        "shingle", F.xxhash64(*(F.get("words", F.col("at") + k) for k in range(SHINGLE_WORDS))))
    windows = None
    for block in range(blocks):
        part = places.where(F.pmod(F.hash("shingle"), F.lit(blocks)) == block)
        hits = runs.join(F.broadcast(part), "shingle").select(
            "doc_id", "words", "at", F.explode("places").alias("place")).select(
            "doc_id", F.greatest(F.col("at") - F.col("place.offset"), F.lit(0)).alias("start_word"),
            F.col("place.length").alias("length"), "words").select(
            "doc_id", "start_word", F.expr("slice(words, start_word + 1, length)").alias("words"))
        windows = hits if windows is None else windows.union(hits)
    windows = stored(windows.distinct().withColumn("fingerprint", simhash(F.col("words"))), "leaks")
    apart = F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint")))
    near = _lookups(windows.select("fingerprint").distinct(), 1).alias("w").join(
        _lookups(items.select("fingerprint").distinct(), 2).alias("i"), ["block", "value"]).where(
        apart <= RADIUS).select(F.col("w.fingerprint"), F.col("i.fingerprint").alias("item")).distinct()
    shingles = F.col("i.shingles")
    return windows.join(near, "fingerprint").alias("w").join(
        items.alias("i"), F.col("w.item") == F.col("i.fingerprint")).select(
        "doc_id", "item_id", "start_word", let(numbered_shingles(F.col("w.words")), lambda s: F.size(
            F.array_intersect(s, shingles)) / F.size(F.array_union(s, shingles))).alias("similarity")
    ).where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(
        F.min_by("start_word", F.struct(-F.col("similarity"), "start_word")).alias("start_word"),
        F.max("similarity").alias("similarity"))
