"""Near-duplicate comments by MinHash locality-sensitive hashing.

Each comment becomes the set of its lower-cased 5-word shingles (a comment of
fewer than five words is one shingle of all its words).  Comments of the same
words are collapsed first, so the hashing work and the candidate search run
once per distinct text.  A MinHash signature of ``bands * rows`` values
is cut into bands; two texts whose signatures agree on a whole band become a
candidate pair.  Every candidate's true Jaccard similarity is then computed
from the shingle sets, and only pairs at or above the threshold are kept, so
every returned similarity is exact.

With ``rows = 5`` and ``bands = 20`` a pair of similarity 0.8 becomes a
candidate with probability 1 - (1 - 0.8**5)**20 > 0.999.

Shingles come from exploding each comment's word list once; hashing and the
MinHash minima are ordinary generated-code expressions and aggregates on data
already partitioned by text.  A comment's shingles take several times the room
of its words, so only words are moved between tasks and stored, and the sets of
candidates are built where the two texts meet.  Candidate pairs are the
pairs within each (band, bucket).  Large buckets and texts with many copies are
cut into blocks, so that their pairs are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.storage import stored

SHINGLE_WORDS = 5
#: Members of a group that one task pairs with each other or with another block.
BLOCK_MEMBERS = 1000


def words(comment: Column) -> Column:
    """Lower-cased words of a comment, split at runs of spaces."""
    parts = F.split(F.lower(comment), " +", -1)
    return F.filter(parts, lambda w: w != "")


def shingle_rows(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per (review_id, shingle) position of each comment.

    The word list is computed once per comment and exploded with its
    positions; each position up to ``len - size`` starts a shingle.  A
    comment of fewer than ``size`` words (even none) gives one shingle of all
    its words.
    """
    ws = docs.select("review_id", words(F.col("comment")).alias("ws"))
    rows = ws.select("review_id", "ws", F.posexplode_outer("ws").alias("pos", "w"))
    n = F.size("ws")
    short = n < size
    keep = (short & F.coalesce(F.col("pos") == 0, F.lit(True))) | \
           (~short & (F.col("pos") <= n - size))
    shingle = F.when(short, F.array_join("ws", " ")).otherwise(
        F.array_join(F.slice("ws", F.col("pos") + 1, size), " "))
    return rows.where(keep).select("review_id", shingle.alias("shingle"))


def shingle_set(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The distinct shingles of a text, as :func:`shingle_rows` makes them."""
    def cut(ws: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(ws) - size + 1, F.lit(1)))
        return F.when(F.size(ws) < size, F.array(F.array_join(ws, " "))).otherwise(
            F.transform(starts, lambda i: F.array_join(F.slice(ws, i, size), " ")))
    return F.array_distinct(F.transform(F.array(words(text)), cut)[0])


def signatures(shingles: DataFrame, n_hashes: int) -> DataFrame:
    """``n_hashes`` MinHash values per review, as the array ``sig``.

    Each shingle is hashed once; the ``i``-th MinHash is the minimum of
    ``xxhash64(i, h)`` over the shingle hashes ``h``.  The per-review
    aggregation runs on data already partitioned by ``review_id``.
    """
    hashed = shingles.select("review_id", F.xxhash64("shingle").alias("h"))
    mins = [F.min(F.xxhash64(F.lit(i), F.col("h"))).alias(f"m{i}")
            for i in range(n_hashes)]
    return hashed.groupBy("review_id").agg(*mins).select(
        "review_id", F.array(*[F.col(f"m{i}") for i in range(n_hashes)]).alias("sig"))


def band_keys(signature: Column, bands: int, rows: int) -> Column:
    """One hash per band of a signature, of the band's number and values."""
    return F.array(*[F.xxhash64(F.lit(b), F.slice(signature, b * rows + 1, rows))
                     for b in range(bands)])


def jaccard(a: Column, b: Column) -> Column:
    """Similarity of two sets, neither of them empty."""
    def of(sets: Column) -> Column:
        both = F.size(F.array_intersect(sets[0], sets[1]))
        return both / (F.size(sets[0]) + F.size(sets[1]) - both)
    return F.transform(F.array(F.array(a, b)), of)[0]


def pairs_within(rows: DataFrame, block: int = BLOCK_MEMBERS) -> DataFrame:
    """All pairs ``a < b`` of members of the same group.

    ``rows`` has the columns ``key`` and ``member``, each row once.  A group is
    cut into blocks of about ``block`` members by a hash, and every two blocks
    meet under a key of their own.  A member is thus sent out once per block of
    its group, and no key joins more than two blocks.  Groups of one member
    are left out before anything is paired.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("key"))
    placed = stored(rows.withColumn("n", size).where("n > 1").select(
        "key", "member", F.ceil(F.col("n") / block).alias("blocks")), "similar").withColumn(
        "own", F.pmod(F.xxhash64("member"), F.col("blocks")))
    sent = placed.select("key", "member", "own", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    sent = sent.select("key", "member", "own", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high"))
    a, b = sent.alias("a"), sent.alias("b")
    same_blocks = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("key", "low", "high")]
    # Two members of one block meet only where that block is paired with itself.
    once = (F.col("a.own") != F.col("b.own")) | (F.col("a.low") == F.col("a.high"))
    return a.join(b, [*same_blocks, F.col("a.member") < F.col("b.member"), once]).select(
        F.col("a.key").alias("key"), F.col("a.member").alias("a"), F.col("b.member").alias("b"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 20,
                    rows: int = 5) -> DataFrame:
    """Pairs ``(review_id_a < review_id_b)`` with Jaccard >= ``threshold``.

    ``docs`` holds one row per ``review_id`` with its ``comment``.
    """
    text = F.array_join(words(F.col("comment")), " ")
    members = stored(
        docs.select("review_id", text.alias("text")).where("text IS NOT NULL").repartition("text")
        .withColumn("id", F.min("review_id").over(Window.partitionBy("text"))), "similar")
    texts = members.where("review_id = id").select("id", "text")
    signed = signatures(shingle_rows(texts.toDF("review_id", "comment").repartition("review_id")), bands * rows)
    buckets = signed.select(
        F.explode(band_keys(F.col("sig"), bands, rows)).alias("key"), F.col("review_id").alias("member"))
    candidates = pairs_within(buckets).select("a", "b").distinct()
    scored = stored(candidates.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                    .select("a", "b", jaccard(shingle_set(F.col("text_a")), shingle_set(F.col("text_b")))
                            .alias("similarity")), "similar").where(F.col("similarity") >= threshold)
    copies = members.select("id", "review_id")
    across = (scored.join(copies.toDF("a", "ra"), "a").join(copies.toDF("b", "rb"), "b")
              .select(F.least("ra", "rb").alias("review_id_a"),
                      F.greatest("ra", "rb").alias("review_id_b"),
                      "similarity"))
    within = pairs_within(copies.toDF("key", "member")).select(
        F.col("a").alias("review_id_a"), F.col("b").alias("review_id_b"),
        F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
