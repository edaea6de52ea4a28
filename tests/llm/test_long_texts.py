"""Very long texts take time in proportion, and their pieces are spread over groups."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from aerolens.llm import identifiers, packing

# Made-up personal data between ordinary words.
ENTRY = "write to ann{0}@example.com from 10.0.0.{1} or call +1 202 555 0{2} today, order AB-{0}-77 "


def plainly_redacted(text, spans):
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_redaction_matches_a_plain_version(spark):
    text = "".join(ENTRY.format(i, i % 256, 100 + i % 900) + "\U0001f600\n" * (i % 3) for i in range(300))
    spans = [(i * 37, i * 37 + 5 + i * 13 % 70, f"k{i % 4}") for i in range(500)] + [(0, 2, "a"), (len(text) - 3, len(text), "z")]
    rows = [(1, text, spans), (2, text[:1024], [(0, 1024, "all")]), (3, text[:2048], [(1024, 1024, "none"), (1000, 1030, "b")]),
            (4, "plain", []), (5, "ab", [(1, 2, "x")])]
    docs = spark.createDataFrame(rows, "id long, text string, spans array<struct<start:int,end:int,kind:string>>")
    got = {r.id: r.clean for r in docs.select("id", identifiers.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert got == {i: plainly_redacted(t, [dict(zip(("start", "end", "kind"), s, strict=True)) for s in found])
                   for i, t, found in rows}


def test_long_texts_take_time_in_proportion(spark):
    def seconds(entries):
        text = "".join(ENTRY.format(i, i % 256, 100 + i % 900) for i in range(entries))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        begin = time.monotonic()
        found = identifiers.find_identifiers(docs)
        clean = docs.join(found.select("doc_id", "spans"), "doc_id").select(
            identifiers.redact(F.col("text"), F.col("spans"))).first()[0]
        assert clean.count("[EMAIL]") == clean.count("[IP]") == clean.count("[PHONE]") == entries
        return time.monotonic() - begin

    seconds(10)
    assert seconds(12000) < 4 * seconds(3000) + 5


def test_pieces_of_long_documents_are_spread(spark):
    docs = spark.range(20).selectExpr("id doc_id", "100000L length", "'a' source", "string(id) cluster")
    got = packing.pack_documents(docs, 100, group=1000).collect()
    sizes = Counter(r.sequence_id.split("-")[0] for r in got)
    assert len(got) == 20000 and len(sizes) == 20 and max(sizes.values()) < 1200
