"""What the corpus pipeline does with languages, and how it reports on sources."""

from __future__ import annotations

import os

import corpus_pipeline
from aerolens.llm import language
from tests.conftest import data_dir

FRENCH, ENGLISH = "le chat est sur la table avec les autres chats", "the cat sat on the mat with all other cats"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, named string"


def test_predicted_languages_fill_missing_ones(spark):
    # Made-up documents; a language that is given stays.
    rows = [(1, FRENCH, "fr", "a", 1, "x"), (2, ENGLISH, "en", "a", 1, "x"), (3, FRENCH + " noirs", None, "b", 1, "x"),
            (4, ENGLISH + " too", None, "b", 1, None), (5, "12 + 3", None, "c", 1, "x"), (6, "!!", "en", "c", 1, "x"),
            (7, "lorem ipsum dolor", "la", "c", 1, "x"), (None, ENGLISH, None, "c", 1, "x")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert {r.doc_id: r.lang for r in kept.collect()} == {
        1: "fr", 2: "en", 3: "fr", 4: "en", 7: "la", None: None}


def test_languages_may_have_any_name(spark):
    rows = [(1, FRENCH, "entry", "", 1, ""), (2, ENGLISH, "EN", "", 1, ""), (3, "der Hund lief in den Wald hinein", "en", "", 1, ""),
            (4, "el perro corre por la calle", "a`b.c", "", 1, "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "entry", 2: "EN", 3: "en", 4: "a`b.c"}


def test_source_report_adds_up(spark):
    path = data_dir("sf0.001")
    got = corpus_pipeline.source_report(spark, path).collect()
    total = spark.read.parquet(os.path.join(path, "documents.parquet")).count()
    left = {s: {r.source: r.n_documents - r.n_dropped for r in got if r.stage == s} for s in corpus_pipeline.REASONS}
    reached = {s: {r.source: r.n_documents for r in got if r.stage == s} for s in corpus_pipeline.REASONS}
    stages = list(corpus_pipeline.REASONS)
    assert sum(reached[stages[0]].values()) == total
    for one, following in zip(stages, stages[1:]):
        assert {k: n for k, n in left[one].items() if n} == reached[following]
    assert any(r.n_dropped for r in got) and all(0 <= r.n_dropped <= r.n_documents for r in got)
