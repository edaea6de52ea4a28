"""How the base-table jobs are run: given run times, shuffles, views and the database copy."""

from __future__ import annotations

from datetime import datetime

import pytest
from aerolens.operators import facts as fx
from aerolens.plans import reports as rj
from aerolens.plans import tables as tj
from tests.conftest import assert_same_rows, data_dir, duck_for

VIEWS = {"valid_trips", "seat_rank_by_traveller", "city_traffic", "route_counts", "monthly_counts", "display_headers",
         "verification_counts", "rating_counts", "country_counts", "feedback_counts"}


def test_reviewers_carry_the_given_run_time(spark):
    when = datetime(2025, 2, 3, 4, 5)
    rows = tj.reviewers_table(spark, data_dir("odd"), when)
    assert {r[0] for r in rows.select("processed_at").distinct().collect()} == {when}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_rows(spark, folder):
    path = data_dir(folder)
    assert_same_rows(tj.first_reviewer_rows(spark, path), duck_for(path), tj.FIRST_ROWS_SQL, ordered=True)


def test_ten_views_are_published(spark):
    path = data_dir("sf0.001")
    assert set(rj.report_views(spark, path)) == VIEWS
    got = rj.publish_report_views(spark, path, "country_counts")
    assert VIEWS <= {t.name for t in spark.catalog.listTables()}
    assert_same_rows(got, duck_for(path), rj.COUNTRY_COUNTS_SQL)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_level_adds_up(spark):
    # A made-up cohort with an unknown seat.
    rows = [("a", 2020, "Economy Class", "Business", "Good", 8), ("a", 2020, None, "Business", "Not Good", None)]
    cohort = spark.createDataFrame(rows, "airline string, review_year int, seat_type string, traveller_type string, "
                                         "status string, rating int")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in fx.satisfaction_levels(cohort).collect()}
    assert got["", None, None, None, None] == (2, 1, 1, 1.0)
    assert got["seat_type", None, None, None, None] == (1, 0, 0, None)
    assert got["airline,seat_type", "a", None, "Economy Class", None] == (1, 1, 1, 1.0)
    assert len({k[0] for k in got}) == 16
    assert fx.satisfaction_levels(cohort.limit(0)).count() == 0
