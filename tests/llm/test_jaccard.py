"""Groups of documents with similar n-grams, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from aerolens.llm import jaccard
from tests.conftest import data_dir


def plain_groups(texts):
    """Size of each set and the smallest id that links lead to, over all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        width = min(5, len(words))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for at, a in enumerate(ids):
        for b in ids[at + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_of_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    want = plain_groups({r.doc_id: r.text for r in docs.collect()})
    assert {r[0]: tuple(r)[1:] for r in jaccard.similar_groups(docs).collect()} == want


def test_chains_of_changed_copies_with_a_common_passage(spark):
    # Made-up words: chains of copies that drift apart, a passage that all share, and borderline sizes.
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(400)}"
    passage, texts = " ".join(word() for _ in range(40)), {}
    for chain in range(12):
        words = [word() for _ in range(rng.choice([4, 9, 45, 90]))]
        for _ in range(14):
            words[rng.randrange(len(words))] = word()
            texts[len(texts) + 1] = " ".join(words) + (" " + passage if chain % 2 else "")
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert {r[0]: tuple(r)[1:] for r in jaccard.similar_groups(rows).collect()} == plain_groups(texts)


def test_repeated_rows_do_not_count_twice(spark):
    # Two made-up texts that share half of their n-grams, each in every partition.
    line = " ".join(f"w{i}" for i in range(60))
    texts = {1: line + " " + " ".join(f"a{i}" for i in range(25)), 2: line + " " + " ".join(f"b{i}" for i in range(25))}
    rows = spark.createDataFrame([*texts.items()] * 40, "doc_id long, text string").repartition(8)
    assert {tuple(r) for r in jaccard.similar_groups(rows).collect()} == {(1, 81, 1), (2, 81, 2)}


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, " \n", 1), (4, "one two", 1), (4, "one two", 1), (5, "ONE two", 1),
            (None, "one  two", 1), (None, "nobody else", 1), (9, "two one", 1)]
    columns = "doc_id long, text string, size long"
    got = jaccard.similar_groups(spark.createDataFrame(rows, columns)).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 4), (None, 1, 4), (None, 1, None), (9, 1, 9)], key=key)
    assert jaccard.similar_groups(spark.createDataFrame([], columns)).count() == 0


def test_related_texts_are_ruled_out_where_they_meet(spark, monkeypatch):
    # Made-up words: all texts share a passage, and no two are similar enough.
    # Groups do not depend on the order of n-grams; in this one, shared ones come early and the texts meet.
    passage = " ".join(f"w{i}" for i in range(70))
    texts = {i: passage + " " + " ".join(f"t{i}x{k}" for k in range(30)) for i in range(1, 61)}
    compared, compare = [], jaccard.compare_fragments

    def counted(pairs, segments):
        compared.append(pairs.count())
        return compare(pairs, segments)

    monkeypatch.setattr(jaccard, "compare_fragments", counted)
    monkeypatch.setattr(jaccard, "_frequency", lambda grams, common: -(grams % 2).astype("int64"))
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    assert {r[0]: tuple(r)[1:] for r in jaccard.similar_groups(rows).collect()} == plain_groups(texts)
    assert sum(compared) < len(texts)


def test_near_copies_meet_once_and_not_at_every_shared_gram(spark):
    # Sets 1 and 2 share 50 n-grams, all three share 30 others, and each has some of its own.
    grams = {1: [*range(80), 100], 2: [*range(80), 200], 3: [*range(50, 80), 300]}
    rows = [(gram, node << 32, len(of)) for node, of in grams.items() for gram in of]
    first = spark.createDataFrame(rows + rows[:81], "gram long, node long, size long").repartition(4)
    met = {}
    for r in jaccard.meeting_places(first).collect():
        met.setdefault(r.place, []).append(r.of.node >> 32)
    assert sorted(map(sorted, met.values())) == [[1, 2], [1, 2, 3]]
