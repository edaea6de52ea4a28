"""What goes together in complaints: causes in one review, and neighbouring words."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.text import comment_tokens
from aerolens.storage import cut_lineage


def complaint_causes(complaints: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Complaints per set of ``causes``: the keywords that they name, singular or plural."""
    tokens = F.col("tokens")
    said = [F.when(F.array_contains(tokens, k) | F.array_contains(tokens, k + "s"), F.lit(k)) for k in sorted(set(keywords))]
    causes = F.array_compact(F.array(*said)) if said else F.array().cast("array<string>")
    return (complaints.select(F.explode(F.array(comment_tokens("comment"))).alias("tokens"))
            .groupBy(causes.alias("causes")).agg(F.count(F.lit(1)).alias("n")))


def frequent_cause_sets(patterns: DataFrame, min_share: Decimal = Decimal("0.05")) -> DataFrame:
    """Sets of two or more causes that at least ``min_share`` of all complaints have.

    ``patterns`` comes from :func:`complaint_causes`.  A set can only be
    frequent if all its parts are, so sets grow by one cause at a time from those
    that are frequent already, and the work ends where none is left.  ``lift``
    is the set's share over the product of the shares of its causes.
    """
    patterns = cut_lineage(patterns)
    total = patterns.select(F.sum("n")).first()[0] or 0
    enough = F.col("n") >= F.lit(min_share) * F.lit(total)
    count = lambda rows: rows.groupBy("causes").agg(F.sum("n").alias("n")).where(enough)
    none = F.array().cast("array<string>")
    grown = patterns.select(F.col("causes").alias("all"), "n", none.alias("causes"))
    single, found = None, None
    while True:
        longer = grown.select("all", "n", "causes", F.explode(F.filter(
            "all", lambda c: F.coalesce(c > F.get("causes", F.size("causes") - 1), F.lit(True)))).alias("next")).select(
            "all", "n", F.concat("causes", F.array("next")).alias("causes"))
        frequent = cut_lineage(count(longer))
        if single is None:
            single, found = frequent, frequent.where(F.lit(False))
        elif frequent.isEmpty():
            break
        else:
            found = found.union(frequent)
        grown = longer.join(frequent.select("causes"), "causes", "left_semi")
    shares = {r["causes"][0]: r["n"] / total for r in single.collect()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)) if shares else None
    chance = F.lit(1.0) if share is None else F.aggregate("causes", F.lit(1.0), lambda p, c: p * share[c])
    return found.select(F.array_join("causes", ",").alias("causes"), F.size("causes").alias("n_causes"), "n",
                        (F.col("n") / F.lit(total or None) / chance).alias("lift"))


def word_pairs(complaints: DataFrame) -> DataFrame:
    """Neighbouring words of complaints, and how much more often than by chance they meet.

    ``n`` counts every occurrence of ``word_1`` directly before ``word_2``,
    ``n_complaints`` the complaints that have it.  ``lift`` compares ``n`` with
    what the words' own frequencies would give: above 1 they attract each other.
    """
    words = F.filter(comment_tokens("comment"), lambda w: w != "")
    first, second = F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words"))
    pairs = F.zip_with(first, second, lambda a, b: F.concat_ws(" ", a, b))
    # Each occurrence adds to n; each pair of a complaint adds once to n_complaints.
    entry = lambda n, once: lambda p: F.struct(p.alias("pair"), F.lit(n).alias("n"), F.lit(once).alias("once"))
    counted = F.concat(F.transform("pairs", entry(1, 0)), F.transform(F.array_distinct("pairs"), entry(0, 1)))
    found = cut_lineage(
        complaints.select(F.explode(F.array(words)).alias("words")).where(F.size("words") > 1)
        .select(F.explode(F.array(pairs)).alias("pairs")).select(F.inline(counted))
        .groupBy("pair").agg(F.sum("n").alias("n"), F.sum("once").alias("n_complaints"))
        .select(F.split_part("pair", F.lit(" "), F.lit(1)).alias("word_1"),
                F.split_part("pair", F.lit(" "), F.lit(2)).alias("word_2"), "n", "n_complaints"))
    of = lambda word, name: found.groupBy(word).agg(F.sum("n").alias(name))
    total = found.select(F.sum("n")).scalar()
    return (found.join(of("word_1", "n1"), "word_1").join(of("word_2", "n2"), "word_2")
            .select("word_1", "word_2", "n", "n_complaints",
                    (F.col("n").cast("double") * total / F.col("n1") / F.col("n2")).alias("lift")))
