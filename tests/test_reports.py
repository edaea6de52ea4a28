"""Reports, facts, trends and keyword jobs agree with their SQL statements."""

from __future__ import annotations

import pytest
from aerolens.plans import reports as rj
from tests.conftest import assert_same_rows, data_dir, duck_for


def test_ordered_route_report_order(spark):
    d = data_dir("sf0.001")
    assert_same_rows(rj.ordered_route_report(spark, d), duck_for(d),
                     rj.ORDERED_ROUTE_REPORT_SQL, ordered=True)


def test_facts_from_tables_equal_projection(spark):
    from pyspark.sql import functions as F

    from aerolens.operators import base_tables as bt
    from aerolens.operators import facts as fx
    from aerolens.plans.tables import staged_valid
    d = data_dir("odd")
    valid = staged_valid(spark, d, "header", "name", "country", "verify",
                         "published_text", "review_value", "comment")
    joined = fx.facts_from_tables(bt.reviewers(valid, F.lit(None)),
                                  bt.review_dates(valid), bt.trips(valid),
                                  bt.comments(valid))
    projected = fx.facts_from_reviews(valid)
    assert sorted(joined.collect()) == sorted(projected.collect())
