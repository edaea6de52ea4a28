"""Find personal data by format, and more of it by the words around it.

E-mail and IP addresses, card and phone numbers have formats that can be
checked, as have long hexadecimal keys.  These seed entities lead to patterns:
the word before an entity with the marks that follow it, such as ``token = "``.
Patterns and the values found behind them form a graph.  A pattern is trusted
as far as its values are, a value as far as the best pattern of high confidence
that it occurs with; both are scored in turn until no further pattern gets there.
Whatever looks like an identifier behind such a pattern is reported as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.fingerprints import let
from aerolens.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where a run of its first characters does, or where the
# last match ended (\G).  Saying so, and never giving characters back (++),
# keeps the search linear in texts with very long runs.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must have for a pattern to be tried at all.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Runs of six or more letters, digits, dashes and underscores with a digit.
IDENTIFIER = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
KEY = r"^(?=.*[a-f])[0-9a-f]{32,}$"
#: The last word of a text with the marks that follow it.
LAST_WORD = r"(?<!\p{L})\p{L}++\P{L}*+$"
BLOCK = 64
#: Characters of the parts into which a text is cut before spans are taken out.
PART = 1024
SPANS = "array<struct<rank:int,start:int,end:int,kind:string,value:string,left:string>>"

#: A trusted pattern stands before so many distinct values of one kind, which
#: make up this share of all its values.
LEAST_VALUES = 5
CONFIDENCE = 0.9


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` applied from 0 on up to each of ``values``, such as a running total.

    ``step`` is associative.  It is applied by blocks, so that long lists stay
    cheap; ``values`` should be bound by ``let``, as each block reads it again.
    """
    total = lambda part: F.aggregate(part, F.lit(0), step)
    sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                       lambda b: total(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
    before = let(sums, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))
    return let(before, lambda done: F.transform(values, lambda _, i: step(
        F.get(done, F.floor(i / BLOCK).cast("int")), total(F.slice(values, i - i % BLOCK + 1, i % BLOCK + 1)))))


def matches(text: Column, pattern: str) -> Column:
    """All matches in order: start and end in characters, value, text before."""
    def placed(values: Column) -> Column:
        pairs = F.arrays_zip(values.alias("value"),
                             F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)).alias("left"))
        return let(pairs, lambda found: let(
            _ends_of(found), lambda ends: F.transform(found, lambda x, i: F.struct(
                (F.get(ends, i) - F.char_length(x["value"])).alias("start"), F.get(ends, i).alias("end"),
                x["value"].alias("value"), F.regexp_extract(x["left"], LAST_WORD, 0).alias("left")))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, placed(values)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,left:string>>")))


def _ends_of(found: Column) -> Column:
    return let(F.transform(found, lambda x: F.char_length(x["left"]) + F.char_length(x["value"])),
               lambda lengths: running(lengths, lambda a, x: a + x))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    return let(F.reverse(digits), lambda d: F.aggregate(
        F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda total, i: total + let(
            F.substring(d, i, F.lit(1)).cast("int") * (2 - i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)))
        % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    """The checks that a match of a kind must pass besides its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """Entities with a checked format: by kind as listed, then by start."""
    def of(kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        tagged = F.transform(found, lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), m["start"].alias("start"), m["end"].alias("end"),
            F.lit(kind).alias("kind"), m["value"].alias("value"), m["left"].alias("left")))
        return F.when(text.contains(NEEDS[kind]), tagged).otherwise(F.array().cast(SPANS))
    return F.concat(*map(of, KINDS))


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Score the patterns of ``mentions`` (``pattern``, ``value``, ``kind``).

    ``kind`` is null where the format says nothing.  Returns ``pattern``,
    ``kind`` and ``trust`` of the patterns that pass both limits.
    """
    edges = stored(mentions.where("pattern <> ''").groupBy("pattern", "value").agg(
        F.max("kind").alias("kind")), "identifiers")
    totals = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    seeds = edges.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    values, reached = seeds, -1
    while True:
        patterns = stored(
            edges.select("pattern", "value").join(values, "value").groupBy("pattern", "kind").agg(
                F.sum("trust").alias("trusted")).join(totals, "pattern").where(
                F.col("trusted") >= LEAST_VALUES).select(
                "pattern", "kind", F.least(F.lit(1.0), F.col("trusted") / F.col("values")).alias("trust")).where(
                F.col("trust") >= CONFIDENCE), "identifiers")
        before, reached = reached, patterns.count()
        if reached in (0, before):
            break
        found = edges.where("kind IS NULL").select("pattern", "value").join(patterns, "pattern")
        values = stored(seeds.union(found.select("value", "kind", "trust")).groupBy("value", "kind").agg(
            F.max("trust").alias("trust")), "identifiers")
    return patterns.groupBy("pattern").agg(
        F.max_by("kind", F.struct("trust", "kind")).alias("kind"), F.max("trust").alias("trust"))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``base`` (entities
    with a checked format) and ``spans`` (these, keys, and what trusted
    patterns add), as arrays of ``rank``, ``start``, ``end`` and ``kind`` in
    that order; places count characters from 0, ends are exclusive.  Kinds
    found by a pattern only begin with ``likely_``.  A null text is empty and
    has no spans; copies of a row give one row each.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string,left:string>>")
    found = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text")).select(
        "doc_id", "text_key", F.when(F.col("text").rlike("[0-9@]"), base_spans(F.col("text"))).otherwise(
            F.array().cast(SPANS)).alias("base"),
        F.when(F.col("text").rlike("[0-9]"), matches(F.col("text"), IDENTIFIER)).otherwise(none).alias("others")),
        "identifiers")
    all_of = F.concat(F.col("base"), F.transform("others", lambda m: F.struct(
        F.lit(len(KINDS)).alias("rank"), m["start"].alias("start"), m["end"].alias("end"),
        F.when(m["value"].rlike(KEY), "key").alias("kind"), m["value"].alias("value"), m["left"].alias("left"))))
    # Another identifier counts unless a base entity that begins before its end reaches into it.
    is_base = F.col("m.rank") < len(KINDS)
    before = Window.partitionBy("doc_id", "text_key").orderBy(
        F.when(is_base, F.col("m.start")).otherwise(F.col("m.end"))).rangeBetween(Window.unboundedPreceding, -1)
    mentions = stored(found.where("size(base) + size(others) > 0").select(
        "doc_id", "text_key", F.explode(all_of).alias("m")).select(
        "doc_id", "text_key", "m.rank", "m.start", "m.end", "m.kind", F.xxhash64("m.value").alias("value"),
        F.lower(F.regexp_replace("m.left", r"[\s0-9]+", " ")).alias("pattern"),
        F.max(F.when(is_base, F.col("m.end"))).over(before).alias("taken")).where(
        (F.col("rank") < len(KINDS)) | F.col("taken").isNull() | (F.col("taken") <= F.col("start"))).drop("taken"),
        "identifiers")
    patterns = stored(trusted_patterns(mentions.select("pattern", "value", "kind")), "identifiers")
    span = lambda kind: F.struct("rank", "start", "end", kind.alias("kind"))
    unnamed = mentions.where("kind IS NULL").drop("kind").join(patterns, "pattern")
    added = mentions.where(F.col("kind") == "key").select("doc_id", "text_key", span(F.col("kind")).alias("span")).union(
        unnamed.select("doc_id", "text_key", span(F.concat(F.lit("likely_"), "kind")).alias("span"))).groupBy(
        "doc_id", "text_key").agg(F.collect_set("span").alias("added"))
    base = F.transform("base", lambda b: F.struct(*(b[c].alias(c) for c in ("rank", "start", "end", "kind"))))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ("doc_id", "text_key")]
    return found.alias("f").join(stored(added, "identifiers").alias("a"), same, "left").select(
        "f.doc_id", "f.text_key", base.alias("base"),
        F.sort_array(F.concat(base, F.coalesce("added", F.slice(base, 1, 0)))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets.

    Spans that overlap are replaced together, under the name of the first.
    """
    order = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def between(parts: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PART).cast("int")
        held = F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * PART + 1, end - start)

    def cut(parts: Column, found: Column, reach: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
            return F.when(s["start"] >= at, F.concat(
                between(parts, at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

        rest = between(parts, F.element_at(reach, -1), F.char_length(text))
        return F.concat(F.array_join(F.transform(found, piece), ""), rest)

    reach = lambda found: let(F.transform(found, lambda s: s["end"]),
                              lambda ends: running(ends, lambda a, x: F.greatest(a, x)))
    clean = let(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PART}}}"), F.lit(0)), lambda parts: let(
        order, lambda found: let(reach(found), lambda ends: cut(parts, found, ends))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)
