"""Base tables agree with their SQL statements on whole input tables."""

from __future__ import annotations

import pytest

from aerolens.functions.text import python_list_items
from aerolens.plans import tables as jobs
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (jobs.reviewers_table, jobs.REVIEWERS_SQL),
    (jobs.review_dates_table, jobs.REVIEW_DATES_SQL),
    (jobs.trips_table, jobs.TRIPS_SQL),
    (jobs.comments_table, jobs.COMMENTS_SQL),
    (jobs.display_headers_table, jobs.DISPLAY_HEADERS_SQL),
    (jobs.label_ratings_table, jobs.LABEL_RATINGS_SQL),
    (jobs.valid_trips_table, jobs.VALID_TRIPS_SQL),
    (jobs.first_reviewer_rows, jobs.FIRST_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


def test_long_escapes_in_trip_cells(spark):
    # Made-up cells: a character beyond four hex digits, a short one, and an
    # escaped backslash before a U.
    cells = r"['a\U0001F600b', '\U000000e9\v', '\\U0001F600']"
    got = spark.createDataFrame([(cells,)], "cells string").select(python_list_items("cells")).first()[0]
    assert got == ["a\U0001F600b", "é\v", "\\U0001F600"]
