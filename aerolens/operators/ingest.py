"""Crawled items to clean review records.

Items come either from listing pages (see ``sources.html_pages``) or as JSON
messages of a scraped-item topic.  Both carry, per field, the list of text
nodes the crawler saw.  Cleaning takes the first node of each scalar field,
decides verification from the body nodes, and sets aside (quarantines) any
item that lacks a required field or has a rating that is not an integer,
recording why.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.text import delete_chars, strip_whitespace

VERIFIED = "Trip Verified"
NOT_VERIFIED = "Not Verified"

# review_id of a page review: page_id shifted left by 20 bits plus position.
PAGE_ID_SHIFT = 20

RECORD_COLUMNS = ("review_id", "header", "name", "country", "published_text",
                  "rating", "verify", "review_value", "comment")

# Scraped-item fields as JSON: lists of text nodes, plus two strings.
ITEM_SCHEMA = ("struct<header:array<string>, name:array<string>, "
               "country:array<string>, time:array<string>, "
               "rating:array<string>, verify:string, "
               "review_value:array<string>, comment:string>")


def verification(body_nodes: Column) -> dict[str, Column]:
    """Exactly two body nodes: verified, comment is the second node.

    Any other count: not verified, comment is the first node (NULL if none).
    The words of the nodes do not matter.
    """
    two = F.size(body_nodes) == 2
    return {
        "verify": F.when(two, F.lit(VERIFIED)).otherwise(F.lit(NOT_VERIFIED)),
        "comment": F.when(two, F.get(body_nodes, 1))
                    .otherwise(F.get(body_nodes, 0)),
    }


def split_verification(page_reviews: DataFrame) -> DataFrame:
    v = verification(F.col("body_nodes"))
    return page_reviews.select("page_id", "position",
                               v["verify"].alias("verify"),
                               v["comment"].alias("comment"))


def integer_text(c: Column) -> Column:
    """Integer value of a text after stripping whitespace; NULL otherwise."""
    stripped = strip_whitespace(c)
    return F.when(stripped.rlike(r"\A[+-]?[0-9]+\z"), stripped.try_cast("int"))


def clean_header(first_header: Column) -> Column:
    """Header without double quotes, commas, CR and LF."""
    return delete_chars(first_header, '",\r\n')


def clean_country(first_country: Column) -> Column:
    """Country without parentheses and outer whitespace."""
    return strip_whitespace(delete_chars(first_country, "()"))


def clean_body(comment: Column) -> Column:
    """Comment without CR, LF and commas."""
    return delete_chars(comment, "\r\n,")


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for ok, reason in checks:
        expr = (F.when(~ok, F.lit(reason)) if expr is None
                else expr.when(~ok, F.lit(reason)))
    return expr


def _has_nodes(c: str) -> Column:
    return F.coalesce(F.size(F.col(c)) > 0, F.lit(False))


def page_records(page_reviews: DataFrame) -> DataFrame:
    """Clean page reviews, with ``reason`` set on records to quarantine."""
    v = verification(F.col("body_nodes"))
    rating = integer_text(F.get(F.col("rating_nodes"), 0))
    reason = first_failure(
        (_has_nodes("body_nodes"), "no body"),
        (_has_nodes("header_nodes"), "no header"),
        (_has_nodes("name_nodes"), "no name"),
        (_has_nodes("time_nodes"), "no time"),
        (_has_nodes("rating_nodes"), "no rating"),
        (rating.isNotNull(), "rating is not an integer"),
    )
    review_id = (F.shiftleft(F.col("page_id"), PAGE_ID_SHIFT)
                 + F.col("position").cast("long"))
    return page_reviews.select(
        "page_id", "position",
        review_id.alias("review_id"),
        clean_header(F.get(F.col("header_nodes"), 0)).alias("header"),
        F.get(F.col("name_nodes"), 0).alias("name"),
        clean_country(F.get(F.col("country_nodes"), 0)).alias("country"),
        F.get(F.col("time_nodes"), 0).alias("published_text"),
        rating.alias("rating"),
        v["verify"].alias("verify"),
        F.col("review_value"),
        clean_body(v["comment"]).alias("comment"),
        reason.alias("reason"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their payload parsed into ``item`` (NULL if unreadable).

    The payload must be one JSON object and nothing else: as the only element
    of a list, text after the object makes the list unreadable or longer.  A
    comment that is not a JSON string is dropped.  The item stands behind a
    generator of one row: a filter on its fields is then not pushed below it,
    where it would parse the payload again for every field.
    """
    payload = F.col("payload")
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    readable = F.json_object_keys(payload).isNotNull() & alone
    item = F.when(readable, F.from_json(payload, ITEM_SCHEMA))
    kind = F.schema_of_variant(F.try_variant_get(
        F.try_parse_json(F.when(readable, payload)), "$.comment", "variant"))
    parsed = messages.select("*", F.explode(F.array(F.struct(
        item.alias("item"), kind.alias("kind")))).alias("parsed"))
    found = F.col("parsed.item")
    return parsed.select(*messages.columns, F.when(found.isNotNull(), found.withField(
        "comment", F.when(F.col("parsed.kind") == "STRING", found["comment"]))).alias("item"))


def message_records(messages: DataFrame) -> DataFrame:
    """Clean scraped-item messages, with ``reason`` set on ones to quarantine.

    Carries every message column; the record columns follow.
    """
    parsed = parse_messages(messages)
    it = F.col("item")
    rating = integer_text(F.get(it["rating"], 0))
    country = clean_country(F.get(it["country"], 0))

    def nonempty(c: Column) -> Column:
        return F.coalesce(F.size(c) > 0, F.lit(False))

    reason = first_failure(
        (it.isNotNull(), "unreadable payload"),
        (nonempty(it["header"]), "no header"),
        (nonempty(it["name"]), "no name"),
        (nonempty(it["time"]), "no time"),
        (nonempty(it["rating"]), "no rating"),
        (it["comment"].isNotNull(), "no comment"),
        (rating.isNotNull(), "rating is not an integer"),
    )
    return parsed.select(
        *messages.columns,
        clean_header(F.get(it["header"], 0)).alias("header"),
        F.get(it["name"], 0).alias("name"),
        F.when(country != "", country).alias("country"),
        F.get(it["time"], 0).alias("published_text"),
        rating.alias("rating"),
        it["verify"].alias("verify"),
        it["review_value"].alias("review_value"),
        clean_body(it["comment"]).alias("comment"),
        reason.alias("reason"))


def dedupe_reviews(records: DataFrame, page_times: DataFrame | None = None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct review across re-fetched pages.

    Records with equal header, name, publication text and comment (NULLs
    equal) are one review.  The kept row comes from the page fetched last;
    among equal fetch times, the smallest ``review_id``.  ``n_copies`` counts
    the group.  ``page_times`` maps ``page_id`` to ``fetched_at``; without
    it, ``records`` must carry ``fetched_at``.  ``carry`` names further
    columns to take from the kept row.
    """
    keyed = records if page_times is None else \
        records.join(page_times.select("page_id", "fetched_at"), "page_id")
    best = F.max(F.struct(
        F.col("fetched_at"), (-F.col("review_id")).alias("neg_id"),
        "review_id", "country", "rating", "verify", *carry))
    grouped = (keyed.groupBy("header", "name", "published_text", "comment")
               .agg(best.alias("k"), F.count(F.lit(1)).alias("n_copies")))
    return grouped.select(
        "k.review_id", "header", "name", "k.country", "published_text",
        "k.rating", "k.verify", "comment", "n_copies", *(f"k.{c}" for c in carry))
