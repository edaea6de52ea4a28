"""Word contrast and rating effects, against SQL and a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from aerolens.operators import causes as cs
from aerolens.plans import causes as cj
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_word_contrast_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(cj.word_contrast_report(spark, path), duck_for(path), cj.WORD_CONTRAST_SQL)


def test_words_count_once_per_review(spark):
    # Made-up comments: three reviews, one of them a complaint.
    rows = spark.createDataFrame(
        [(1, "Late, late; LATE"), (9, "never late"), (8, None)], "rating int, comment string")
    got = {r["word"]: tuple(r)[1:] for r in cs.word_contrast(rows, cs.review_totals(rows)).collect()}
    assert got == {"late": (2, 1, pytest.approx(1.5)), "never": (1, 0, 0.0)}


def test_lift_is_null_without_complaints(spark):
    rows = spark.createDataFrame([(9, "fine")], "rating int, comment string")
    assert [tuple(r) for r in cs.word_contrast(rows, cs.review_totals(rows)).collect()] == [("fine", 1, 0, None)]


def test_effects_minimise_the_stated_sum(spark):
    # Made-up ratings of two airlines and two cabins.
    reviews = [(9, "a", "x"), (8, "a", "y"), (2, "b", "x"), (1, "b", "x"), (5, "b", None)]
    rows = spark.createDataFrame(
        [(r, [t for t in (("airline", a), ("seat_type", s)) if t[1]]) for r, a, s in reviews],
        f"rating int, terms {cs.TERMS}")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cs.rating_effects(rows).collect()}
    terms = [("airline", "a"), ("airline", "b"), ("seat_type", "x"), ("seat_type", "y")]
    holds = np.array([[1, a == "a", a == "b", s == "x", s == "y"] for _, a, s in reviews], float)
    penalty = np.diag([0.0, 1, 1, 1, 1])
    want = np.linalg.lstsq(np.r_[holds, penalty], np.r_[[r for r, *_ in reviews], np.zeros(5)], rcond=None)[0]
    assert got == {t: (int(holds[:, i].sum()), pytest.approx(want[i])) for i, t in enumerate(terms, 1)}


def test_no_reviews_have_no_effects(spark):
    assert cs.rating_effects(spark.createDataFrame([], f"rating int, terms {cs.TERMS}")).count() == 0


def test_comments_are_split_into_tokens_once(spark):
    # Made-up reviews; the plan holds one expression that deletes punctuation, not one a keyword.
    rows = spark.createDataFrame(
        [("a", "Economy", None, "Cold food, rude staff"), ("a", None, None, None)],
        "airline string, seat_type string, traveller_type string, comment string")
    terms = rows.select(cs.review_terms(("food", "seat", "staff")).alias("terms"))
    assert [[tuple(t) for t in r.terms] for r in terms.collect()] == [
        [("airline", "a"), ("seat_type", "Economy"), ("keyword", "food"), ("keyword", "staff")], [("airline", "a")]]
    assert terms._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
