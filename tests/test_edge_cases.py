"""Edge cases of the operators on small rows built here (all made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolens.operators import base_tables as bt
from aerolens.operators import facts as fx
from aerolens.operators import keywords as kw
from aerolens.operators import reports as rp


def _one_col(spark, values, name, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                 f"review_id long, {name} {dtype}")


def test_review_dates(spark):
    texts = ["3rd May 2021", "22nd Jan 2020", "3rd Feb 2020", "31st June 2020",
             "21 June 2020", "junk", "13th  2019", " 2nd March 2018 ", ""]
    got = {r.review_id: (r.review_day, r.review_month, r.review_year)
           for r in bt.review_dates(_one_col(spark, texts, "published_text")).collect()}
    assert got[0] == (3, 5, 2021)
    assert got[1] == (22, 1, 2020)
    assert got[2] == (3, None, 2020)
    assert got[3] == (31, 6, 2020)
    assert got[4] == (21, 6, 2020)
    assert got[5] == (None, None, None)
    assert got[6] == (13, None, 2019)
    assert got[7] == (2, 3, 2018)
    assert got[8] == (None, None, None)


def test_trip_decoding(spark):
    values = [
        "['Business', 'First Class', 'A to B', 'May 2021']",
        "['A320', 'First Class', 'A to B', 'May 2021']",
        "['First Class', 'A to B', 'May 2021']",
        "[]",
        "['A320', 'Solo Leisure', 'Economy Class', 'A to B via C', 'May 2021']",
        "['Solo Leisure', 'Economy Class', 'A to B to C', 'May 2021']",
        "['Solo Leisure', 'Economy Class', 'LHR-JFK', 'May 2021']",
        "['Solo Leisure', 'Economy Class', \"Washington, DC to Chicago O'Hare\", 'May 2021']",
        "['Solo Leisure', 'Economy\\xa0Class', ' Oslo  to Rome ', 'May 2021']",
        "not a list",
    ]
    rows = {r.review_id: r for r in bt.trips(_one_col(spark, values, "review_value")).collect()}
    assert (rows[0].aircraft, rows[0].traveller_type, rows[0].seat_type) == \
        (None, "Business", "First Class")
    assert rows[1].traveller_type == "A320"
    assert (rows[2].seat_type, rows[2].origin, rows[2].date_flown) == ("First Class", None, None)
    assert (rows[3].seat_type, rows[3].origin) == (None, None)
    assert (rows[4].aircraft, rows[4].origin, rows[4].destination) == ("A320", "A", "B via C")
    assert (rows[5].origin, rows[5].destination) == ("A", "B")
    assert (rows[6].origin, rows[6].destination) == ("LHR-JFK", None)
    assert (rows[7].origin, rows[7].destination) == ("Washington, DC", "Chicago O'Hare")
    assert rows[8].seat_type == "Economy Class"
    assert (rows[8].origin, rows[8].destination) == ("Oslo ", "Rome")
    assert rows[9].seat_type is None


def test_reviewer_header_repairs(spark):
    df = spark.createDataFrame(
        [(1, "Wonâ€™t return; sad.", " A Reed ", " Canada\t", "3rd May 2021", 4, "x")],
        "review_id long, header string, name string, country string, "
        "published_text string, rating int, verify string")
    r = bt.reviewers(df, F.lit(None).cast("timestamp_ntz")).first()
    assert r.header == "Won't return, sad."
    assert r.name == "A Reed" and r.country == "Canada\t"
    shown = bt.display_headers(spark.createDataFrame([(1, "Won\\t return.")],
                                                     "review_id long, header string")).first()
    assert shown.header == "Won't return,"


def test_rating_validity(spark):
    staged = spark.createDataFrame(
        [(1, "8"), (2, None), (3, ""), (4, "na"), (5, "7.5"), (6, " 8"), (7, "08"),
         (7, "08"), (8, "8\n")],
        "review_id long, rating string")
    got = dict((r.review_id, r.rating) for r in bt.valid_reviews(staged).collect())
    assert got == {1: 8, 2: None, 3: None, 7: 8}


def test_labels_and_complaints(spark):
    df = spark.createDataFrame([(1, 5, "Trip Verified"), (2, 4, "Trip Verified"),
                                (3, None, "Trip Verified"), (4, 1, "Not Verified")],
                               "review_id long, rating int, verify string")
    labels = dict((r.review_id, r.status) for r in bt.label_ratings(df).collect())
    assert labels == {1: "Good", 2: "Bad", 3: "Bad", 4: "Bad"}
    complaints = [r.review_id for r in kw.verified_complaints(df).collect()]
    assert complaints == [2]


def test_seat_rank_ties_leave_gaps(spark):
    counts = spark.createDataFrame([("Business", "A", 3), ("Business", "B", 3),
                                    ("Business", "C", 1)],
                                   "traveller_type string, seat_type string, n long")
    got = {r.seat_type: r.seat_rank for r in rp.seat_rank_by_traveller(counts).collect()}
    assert got == {"A": 1, "B": 1, "C": 3}


def test_city_traffic_needs_both_sides(spark):
    trips = spark.createDataFrame([(1, "A", "B"), (2, "B", "C"), (3, "B", None)],
                                  "review_id long, origin string, destination string")
    got = [tuple(r) for r in rp.city_traffic(trips).collect()]
    assert got == [("B", 2, 1)]


def test_yearly_and_pivot_cells(spark):
    cohort = spark.createDataFrame(
        [(2020, 8, "Good", "Solo Leisure"), (2020, 2, "Not Good", "Solo Leisure"),
         (2020, None, "Not Good", "Other")],
        "review_year int, rating int, status string, traveller_type string")
    y = fx.yearly_satisfaction(cohort).first()
    assert (y.n_good, y.n_not_good, y.n_rated) == (1, 2, 2)
    piv = {r.status: r for r in fx.traveller_pivot(cohort).collect()}
    assert piv["Good"].business is None and piv["Good"].solo_leisure == 1
    assert piv["Not Good"].solo_leisure == 1


def test_tokens_and_phrases(spark):
    df = spark.createDataFrame(
        [(1, "Check-in  café!"), (2, "Hard seat, my seat, old seats."),
         (3, "Food was cold"), (4, "Late - food"), (5, "Poor seating")],
        "review_id long, comment string")
    toks = {r.review_id: r.t for r in
            df.select("review_id", kw.comment_tokens("comment").alias("t")).collect()}
    assert toks[1] == ["checkin", "", "caf"]
    entries = kw.phrase_entries(df, ("seat", "food"), carry=("review_id",)).collect()
    by = {}
    for e in entries:
        by.setdefault((e.review_id, e.keyword), []).append(e.phrase)
    assert by[(2, "seat")] == ["hard seat", "old seats"]
    assert by[(3, "food")] == [None, "0"]
    assert by[(4, "food")] == [" food", "0"]
    assert by[(5, "seat")] == ["0", "0"]


def test_keyword_rates(spark):
    counts = spark.createDataFrame([("food", "0", 5), ("food", None, 1),
                                    ("food", "cold food", 2)],
                                   "keyword string, phrase string, n long")
    r = kw.keyword_rates(counts, F.lit(8)).first()
    assert (r.mentions, r.percent) == (3, 37.5)
    only_zero = counts.where(F.col("phrase") == "0")
    r = kw.keyword_rates(only_zero, F.lit(8)).first()
    assert (r.mentions, r.percent) == (0, 0.0)
    r = kw.keyword_rates(counts, F.lit(0)).first()
    assert r.percent is None
    half_up = kw.keyword_rates(
        spark.createDataFrame([("x", "a x", 1)], "keyword string, phrase string, n long"),
        F.lit(32)).first()
    assert half_up.percent == 3.13


def test_trip_lists_parse_like_python_literals(spark):
    import ast
    import os

    from tests.conftest import data_dir
    from aerolens.functions.text import python_list_items
    path = os.path.join(data_dir("odd"), "staged_reviews.parquet")
    df = spark.read.parquet(path).select("review_value").distinct()
    rows = df.select("review_value",
                     python_list_items(F.col("review_value")).alias("items")).collect()
    assert rows
    for r in rows:
        try:
            want = ast.literal_eval(r.review_value)
        except (ValueError, SyntaxError):
            want = None
        if not isinstance(want, list):
            want = None
        assert r["items"] == want, r.review_value
