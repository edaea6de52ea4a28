"""Satisfaction after every staging run: against SQL, after a stop, and with a late run."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from aerolens.plans import history
from aerolens.sources.tables import staged_reviews
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark

COLUMNS = ("review_id long, staged_at timestamp_ntz, airline string, header string, name string, country string, "
           "published_text string, rating string, verify string")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(history.satisfaction_history_by_run(spark, path), duck_for(path), history.SATISFACTION_HISTORY_SQL)


def test_history_resumes_after_a_stop(spark):
    path = data_dir("odd")
    staged, place = staged_reviews(spark, path), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    first = rows_of_spark(history.record_satisfaction(staged, place, runs_per_merge=1, max_merges=1))
    full = history.record_satisfaction(staged, place)
    assert set(first) < set(rows_of_spark(full))
    assert_same_rows(full, duck_for(path), history.SATISFACTION_HISTORY_SQL)
    assert sorted(rows_of_spark(history.record_satisfaction(staged, place)), key=str) == sorted(rows_of_spark(full), key=str)


def test_figures_follow_changed_ratings(spark):
    # Made-up reviews: one is staged again with a worse rating, then a run comes late.
    def row(number, day, airline, name, rating):
        return number, datetime(2024, 1, day), airline, "h", name, "c", "1st May 2020", rating, "Trip Verified"

    rows = [row(1, 2, "a", "ann", "9"), row(2, 2, "a", "bob", ""), row(3, 3, "a", "ann", "2"), row(4, 4, "b", "cy", "7")]
    late = [row(5, 1, "a", "ann", "8"), row(6, 1, "a", "dee", "6")]
    place = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    got = rows_of_spark(history.record_satisfaction(spark.createDataFrame(rows, COLUMNS), place))
    day = lambda n: datetime(2024, 1, n)
    want = [(day(2), "a", 2, 2, 0, 1, 1, 1.0), (day(3), "a", 2, 0, 1, 1, 0, 0.0), (day(4), "a", 2, 0, 0, 1, 0, 0.0),
            (day(4), "b", 1, 1, 0, 1, 1, 1.0)]
    assert sorted(got) == want
    got = rows_of_spark(history.record_satisfaction(spark.createDataFrame(rows + late, COLUMNS), place))
    assert sorted(got) == [(day(1), "a", 3, 1, 1, 2, 1, 0.5), (day(1), "b", 1, 0, 0, 1, 1, 1.0), *want]
