"""Every operator gives a defined result for odd rows and for empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from aerolens.llm import (decontamination, identifiers, language, licenses, packing, quality, simhash,
                          toxicity)

# Made up for the test: nulls, blanks, copies, and columns named like results.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score string, "
           "fingerprint string, value string")
LONG = "the cat sat on a mat and then it ran off to see the other cats of the town " * 2000
ROWS = [(1, None, None, None, None, "x", "x", "x"), (2, "", "en", "a", 0, "x", "x", "x"),
        (3, "  \n ", "en", "a", 4, "x", "x", "x"), (4, LONG, "en", "a", len(LONG), "x", "x", "x"),
        (5, "le chat est sur la table avec les autres chats", "fr", None, 46, None, None, None),
        (6, "write to ann@example.com or call", "en", "b", 32, None, None, None),
        (6, "write to ann@example.com or call", "en", "b", 32, None, None, None), (7, "\U0001f600 !!", None, "c", 4, "", "", "")]


def apply(name, spark, docs):
    if name == "language":
        return language.identify_languages(docs, language.learn_languages(docs))
    if name == "toxicity":
        labels = spark.createDataFrame([(4, 0), (5, 1), (6, None)], "doc_id long, toxic int")
        return toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    if name == "quality":
        return quality.score_quality(docs, quality.learn_quality(docs))
    if name == "packing":
        return packing.pack_documents(docs.selectExpr("*", "char_length(text) length", "text cluster"), 10 ** 6)
    return {"simhash": simhash.near_duplicate_groups, "licences": licenses.scan_licences,
            "identifiers": identifiers.find_identifiers}[name](docs)


NAMES = ("language", "toxicity", "quality", "packing", "simhash", "licences", "identifiers")


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_give_one_result_each(spark, name):
    got = apply(name, spark, spark.createDataFrame(ROWS, COLUMNS)).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in ROWS]


@pytest.mark.parametrize("name", NAMES)
def test_empty_table_gives_no_rows(spark, name):
    assert apply(name, spark, spark.createDataFrame([], COLUMNS)).count() == 0


def test_leaks_of_odd_rows(spark):
    docs, none = spark.createDataFrame(ROWS, COLUMNS), spark.createDataFrame([], COLUMNS)
    items = spark.createDataFrame([(1, None), (2, ""), (3, LONG[:75])], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(4, 3)]
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    items = spark.createDataFrame([(3, LONG[:75])], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs, left in ((spark.createDataFrame(ROWS, COLUMNS), {5, 6}), (spark.createDataFrame([], COLUMNS), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == columns
        kept = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
        assert {r.doc_id for r in kept} == left
        assert [r.text for r in kept if r.doc_id == 6] == ["write to [EMAIL] or call"][:len(left)]
