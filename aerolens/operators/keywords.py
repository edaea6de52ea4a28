"""Complaint keyword phrases and keyword mention rates.

A complaint is a verified comment rated below 5.  For every complaint and
keyword there are two entries, one for the keyword and one for its plural
(keyword + ``s``).  Each entry is the phrase made of the token before the
first occurrence of that form and the form itself; ``'0'`` when the form is
absent; NULL when the form is the first token.  Counting entries per phrase
shows what complainers say about seats, food, staff and so on.

All keywords are handled in a single pass over the complaints: every row
emits its entries for all keywords at once and one aggregation counts them,
with partial counts merged map-side (the very common ``'0'`` entry costs one
partial row per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.text import comment_tokens

# The five keywords whose phrases the complaint report counts.
CORE_KEYWORDS = ("service", "seat", "food", "beverage", "staff")

NO_MATCH = "0"
VERIFIED = "Trip Verified"


def keywords_from_table(keyword_table: DataFrame, keyword_set: str | None = "core",
                        ) -> tuple[str, ...]:
    """Keywords of one set from the keyword lookup table, sorted.

    The lookup table is a fixed list of a few words.
    """
    rows = keyword_table
    if keyword_set is not None:
        rows = rows.where(F.col("keyword_set") == keyword_set)
    return tuple(sorted(r[0] for r in rows.select("keyword").distinct().collect()))


def verified_complaints(comment_rows: DataFrame, threshold: int = 5) -> DataFrame:
    """Verified comments rated below ``threshold``; unrated is no complaint."""
    return comment_rows.where((F.col("verify") == VERIFIED)
                              & (F.col("rating") < threshold))


def phrase_for(tokens: Column, form: str) -> Column:
    """Entry for one word form: previous token + space + form, '0' or NULL."""
    pos = F.array_position(tokens, F.lit(form))
    previous = F.get(tokens, (pos - 2).cast("int"))
    return (F.when(pos == 0, F.lit(NO_MATCH))
            .when(pos == 1, F.lit(None).cast("string"))
            .otherwise(F.concat(previous, F.lit(" " + form))))


def entry_structs(tokens: Column, keywords: Sequence[str]) -> Column:
    """All entries of one comment as ``array<struct<keyword, phrase>>``."""
    items = []
    for kw in keywords:
        for form in (kw, kw + "s"):
            items.append(F.struct(F.lit(kw).alias("keyword"),
                                  phrase_for(tokens, form).alias("phrase")))
    return F.array(*items)


def phrase_entries(complaints: DataFrame, keywords: Sequence[str] = CORE_KEYWORDS,
                   comment: str = "comment",
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per entry: ``carry`` columns, keyword, phrase.

    Without keywords there are no entries.
    """
    kws = tuple(dict.fromkeys(keywords))
    if not kws:
        none = F.lit(None).cast("string")
        return complaints.select(*carry, none.alias("keyword"),
                                 none.alias("phrase")).where(F.lit(False))
    with_tokens = complaints.select(*carry, comment_tokens(comment).alias("tokens"))
    return (with_tokens
            .select(*carry, F.explode(entry_structs(F.col("tokens"), kws)).alias("e"))
            .select(*carry, "e.keyword", "e.phrase"))


def phrase_counts(complaints: DataFrame, keywords: Sequence[str] = CORE_KEYWORDS,
                  comment: str = "comment") -> DataFrame:
    """Entries counted per keyword and phrase (NULL phrase included)."""
    return (phrase_entries(complaints, keywords, comment)
            .groupBy("keyword", "phrase").agg(F.count(F.lit(1)).alias("n")))


def cabin_phrase_counts(complaints: DataFrame,
                        keywords: Sequence[str] = CORE_KEYWORDS) -> DataFrame:
    """Entries counted per seat type, keyword and phrase.

    ``complaints`` carries the ``seat_type`` of each review (NULL when
    unknown, which forms its own group).
    """
    return (phrase_entries(complaints, keywords, carry=("seat_type",))
            .groupBy("seat_type", "keyword", "phrase")
            .agg(F.count(F.lit(1)).alias("n")))


def is_mention(phrase: Column) -> Column:
    """An entry other than the no-match marker; a NULL phrase counts."""
    return ~phrase.eqNullSafe(F.lit(NO_MATCH))


def keyword_rates(counts: DataFrame, cohort_size: Column) -> DataFrame:
    """Mentions per keyword and mentions per 100 cohort reviews.

    ``cohort_size`` is a scalar column (the number of cohort reviews).
    Mentions and divisor come from different populations: mentions from
    complaints of any year or route, the divisor from the verified cohort.
    An empty cohort gives a NULL percent.
    """
    mentions = (counts.groupBy("keyword")
                .agg(F.sum(F.when(is_mention(F.col("phrase")), F.col("n"))
                           .otherwise(F.lit(0))).cast("long").alias("mentions")))
    return mentions.select("keyword", "mentions",
                           percent_of("mentions", cohort_size).alias("percent"))


def percent_of(part: str | Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half-up; NULL when ``whole`` is 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.round(F.try_divide(F.lit(100.0) * part, whole.cast("double")), digits)


def mention_counts(tokens: Column, keywords: Sequence[str]) -> list[Column]:
    """Per keyword, the number of mention entries (0, 1 or 2) of one comment."""
    out = []
    for kw in keywords:
        n = (F.when(F.array_contains(tokens, kw), 1).otherwise(0)
             + F.when(F.array_contains(tokens, kw + "s"), 1).otherwise(0))
        out.append(n)
    return out
