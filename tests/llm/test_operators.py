"""Operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.llm import decontamination, fingerprints, identifiers, jobs, licenses, packing, simhash, tables, toxicity, warc
from aerolens.llm.ordering import in_order
from aerolens.storage import fresh_dir
from tests.conftest import data_dir


def groups_of(pairs, nodes):
    """Smallest reachable node, by repeated sweeps over the links."""
    low = {n: n for n in nodes}
    while True:
        new = dict(low)
        for a, b in pairs:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(7, 7), (50, 39), (50, 39)]
    got = tables.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    want = groups_of(links, {n for pair in links for n in pair})
    assert {r.node: r.component for r in got} == want


@pytest.mark.parametrize("most", [1 << 14, 8])
def test_near_fingerprints_are_linked(spark, most):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    words = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 3))) for b in base for _ in range(12)} | {0, 1}
    rows = [(i, w - (1 << 64) if w >> 63 else w) for i, w in enumerate(sorted(words))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long"), 2, most)
    near = [(i, j) for i, a in rows for j, b in rows if i < j and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    ids = range(len(rows))
    assert groups_of([(r.a, r.b) for r in links.collect()], ids) == groups_of(near, ids)


def test_leaks_match_a_search_over_all_windows(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, [rng.choice(vocabulary) for _ in range(rng.randint(12, 50))]) for i in range(12)]
    docs = []
    for d in range(120):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 2)):
            passage[rng.randrange(len(passage))] = "changed"
        docs.append((d, [rng.choice(vocabulary) for _ in range(30)] + passage[:rng.randint(5, 99)] + ["end"] * 3))

    def shingles(words):
        found = [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
        return {(s, found[:i].count(s)) for i, s in enumerate(found)}

    def likeness(a, b):
        return len(a & b) / len(a | b)

    want = {(d, i) for d, text in docs for i, item in items if max(
        likeness(shingles(text[k:k + len(item)]), shingles(item)) for k in range(len(text))) >= 0.8}
    frame = lambda rows, name: spark.createDataFrame([(k, " ".join(w)) for k, w in rows], f"{name} long, text string")
    got = decontamination.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 20


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(4)
    rows = []
    for n in (8, 40, 300, 2000):
        for _ in range(10):
            words = [str(rng.randrange(10 ** 6)) for _ in range(n)]
            cut = rng.randrange(n)
            rows.append((" ".join(words), " ".join(words[:cut] + words[::-1][cut:])))
    sets = lambda t: {tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))}
    want = np.array([len(sets(a) & sets(b)) / len(sets(a) | sets(b)) for a, b in rows])
    print_of = fingerprints.fingerprint
    got = np.array([r[0] for r in spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.likeness(print_of(F.col("a")), print_of(F.col("b")))).collect()])
    assert np.abs(got - want).mean() < 0.04 and np.abs(got - want).max() < 0.2


def plain_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data_formats_match_plain_patterns(spark):
    # Made-up fragments of addresses and numbers, joined at random.
    parts = ["1", "22", "255", ".", ".", "-", " ", "+", "@", "a", "b.c", "_", "é", "\U0001f600",
             "4111 1111 1111 1111", "(", "5500005555555559", "+1 (202) 555-0123", "10.0.0.7"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", identifiers.base_spans(F.col("text")).alias("s")).collect()
    assert all([(s.kind, s.start, s.end) for s in r.s] == plain_spans(texts[r.doc_id]) for r in rows)


def test_patterns_find_identifiers_of_unknown_format(spark):
    # Made-up keys; the last one has a format that nothing else knows.
    keys = [hashlib.md5(str(i).encode()).hexdigest() + "a" for i in range(20)]
    texts = [f'set token = "{k}" now' for k in keys] + ['set token = "ZX-99-QQ71" now', "built in 20240101 or so"]
    found = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in found.collect()}
    assert kinds[0] == ["key"] and kinds[20] == ["likely_key"] and kinds[21] == []


def test_archives_round_trip(spark):
    # Made-up pages: copies of a large payload, a small one, and odd values.
    rows = [(i, f"http://a/{i}\n", b"x" * 1500) for i in (3, 9, 5)] + [
        (1, None, b"small"), (2, "http://a/2", b"small"), (4, "http://a/4", None), (8, "u", b"\r\n\r\nWARC/1.1\r\n" * 90)]
    pages = spark.createDataFrame(rows, "key long, uri string, payload binary")
    sizes = pages.selectExpr("key", "sha1(payload) digest", "coalesce(octet_length(payload), 0) size")
    files = []
    for parts in (1, 5):
        folder = fresh_dir(spark, "archives")
        warc.write_archives(pages.repartition(parts), warc.plan_revisits(sizes), folder, "2024-01-01T00:00:00Z",
                            shard_bytes=2000, file_bytes=300)
        files.append(sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect())))
        got = {r.key: r for r in warc.read_archives(spark, folder).collect()}
        assert {k: r.refers_to for k, r in got.items()} == {1: None, 2: None, 3: 9, 4: None, 5: 9, 8: None, 9: None}
        for key, _, payload in rows:
            assert got[key].payload_bytes == len(payload or b"")
            assert got[key].payload_digest == hashlib.sha1(payload or b"").hexdigest()
            assert got[key].refers_to or bytes(got[key].payload) == (payload or b"")
    assert files[0] == files[1] and len(files[0]) > 1


def test_order_over_ranges(spark):
    rows = [(k * 7 % 1009, k % 5) for k in range(1, 500)]
    got = in_order(spark.createDataFrame(rows, "k long, n long").repartition(7), "k", "n").collect()
    order = sorted(rows)
    assert {r.k: (r.previous, r.before) for r in got} == {
        k: (order[i - 1][0] if i else None, sum(n for _, n in order[:i])) for i, (k, _) in enumerate(order)}


def test_packing_is_tight_and_without_conflicts(spark):
    rng = random.Random(1)
    rows = [(i, rng.randint(0, 250), "hot" if i % 3 == 0 else f"s{i % 40}", str(i % 150)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster string")
    got = packing.pack_documents(docs, 100, group=200).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, length, _, _ in rows:
        end = 0
        for start, size in sorted(by_doc[doc]):
            assert start == end
            end += size
        assert end == length
    for held in by_sequence.values():
        held.sort(key=lambda r: (r.offset, r.length))
        assert all(a.offset + a.length <= b.offset for a, b in zip(held, held[1:], strict=False))
        assert held[-1].offset + held[-1].length <= 100
        for column in (2, 3):
            marks = [rows[r.doc_id][column] for r in held]
            assert len(marks) == len(set(marks))


def test_licences_of_sentence_sequences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files. The above copyright notice and this permission notice shall be included "
           "in all copies or substantial portions of the Software.\n\nThe software is provided \"as is\", without warranty.")
    texts = [mit, "Text.\nReleased under the MIT License.", "This work is licensed under the GNU General Public "
             "License, version 3.", "LICENSED UNDER CC BY-NC 4.0.", "A fishing licence is required.", mit + "\n\nLicensed "
             "under the Apache License, Version 2.0."]
    got = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [list(r.licences) for r in sorted(got)] == [
        ["MIT"], ["MIT"], ["GPL-3.0"], ["CC-BY-NC-4.0"], [], ["MIT", "Apache-2.0"]]


GPL2 = """\
This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License along
with this program; if not, write to the Free Software Foundation, Inc.,
51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""
BSD2 = """\
Copyright (c) 2015 Example Inc. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
BSD3 = BSD2 + """\
3. Neither the name of Example Inc. nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
MIT = """\
Copyright (c) 2015 Example Authors
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:
The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software."""


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", "dnl "])
def test_licences_of_file_headers(spark, mark):
    texts = {"GPL-2.0-or-later": GPL2, "BSD-2-Clause": BSD2 + AS_IS, "BSD-3-Clause": BSD3 + AS_IS, "MIT": MIT,
             "GPL-2.0": GPL2.replace("either version 2 of the License, or\n(at your option) any later version",
                                     "version 2 of the License").split("\n\n")[0],
             "CC-BY-4.0": "Photos are shared under CC BY 4.0.",
             "CC-BY-SA-4.0": "Free to use under Creative\nCommons Attribution-ShareAlike 4.0."}
    rows = [(name, "\n".join((mark + line).rstrip() for line in text.split("\n")) + "\n\nint x = 0;\n")
            for name, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert {r.doc_id: r.licences for r in licenses.scan_licences(docs).collect()} == {name: [name] for name in texts}


def held_out(spark, job, label, predicted):
    folder = data_dir("sf0.1")
    labels = tables.read_table(spark, folder, "labels").join(
        tables.read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id", "right")
    rows = job(spark, folder).join(labels.select("doc_id", F.col(label).alias("truth")), "doc_id").where("truth IS NOT NULL")
    rows = rows.where("held_out") if "held_out" in rows.columns else rows
    return rows.groupBy("truth").agg(F.avg((F.col(predicted) == F.col("truth")).cast("double"))).collect()


def test_held_out_languages(spark):
    assert min(r[1] for r in held_out(spark, jobs.document_languages, "lang", "lang_pred")) > 0.98


def test_held_out_toxicity(spark):
    rates = dict(map(tuple, held_out(spark, jobs.toxicity_scores, "toxic", "predicted")))
    assert rates[0] > 0.97 and rates[1] > 0.75


def test_windows_cover_the_whole_text():
    run = "今天天气很好我们一起去公园散步然后回家吃饭看书睡觉明天再见"
    assert {run[i:i + 2].encode() for i in range(len(run) - 1)} <= toxicity.windows(run)
    address = "https://example.org/" + "".join(chr(97 + i * i % 23) for i in range(200))
    parts = toxicity.windows(address)
    assert max(map(len, parts)) <= toxicity.LONGEST_WINDOW
    assert all(any(address[i:i + 8].encode() in part for part in parts) for i in range(len(address) - 8))
    assert toxicity.windows("So, a bad day!") == {b"so", b"a", b"bad", b"day"}


def test_every_marking_word_is_in_the_dictionary():
    rng = random.Random(4)
    words = sorted({bytes(rng.choices(b"abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 12))) for _ in range(3000)})
    compressor = toxicity._compressor(*toxicity.word_dictionary(words))
    frame = len(compressor.compress(b""))
    assert max(len(compressor.compress(toxicity.widen(w))) for w in words) < frame + 10


def test_toxic_words_at_the_end_of_text_without_spaces(spark):
    # Made-up sentences; the marking word is an invented insult.
    rng = random.Random(6)
    plain = [chr(0x4e00 + i) for i in range(300)]
    rows = [(i, "".join(rng.choices(plain, k=60)) + ("龘靐" if i % 3 == 0 else "") + "".join(rng.choices(plain, k=5)),
             int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"), learn_from=F.col("doc_id") < 150)
    got = toxicity.score_toxicity(docs.where("doc_id >= 150"), model).collect()
    assert {r.doc_id: r.predicted for r in got} == {i: toxic for i, _, toxic in rows[150:]}


def test_quality_without_labels(spark):
    job = lambda s, d: jobs.quality_scores(s, d).withColumn("keep", F.col("keep").cast("int"))
    rates = dict(map(tuple, held_out(spark, job, "quality", "keep")))
    assert rates[1] > 0.98 and rates[0] > 0.85
