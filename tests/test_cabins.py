"""Cabin comparison and pivots over observed values."""

from __future__ import annotations

import pytest

from aerolens.operators import facts as fx
from aerolens.plans import reports as rj
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_cabins_match_sql(spark, size):
    assert_same_rows(rj.cabin_report(spark, data_dir(size)), duck_for(data_dir(size)),
                     rj.CABIN_SATISFACTION_SQL)


def test_pivot_has_a_column_for_every_value(spark):
    rows = [(2020, "Good", "Pod"), (2020, "Good", "Pod"), (2020, "Good", "Suite"), (2021, "Good", None)]
    got = fx.observed_pivot(spark.createDataFrame(rows, "review_year int, status string, seat string"), "seat")
    assert [r.asDict() for r in got.collect()] == [{"review_year": 2020, "status": "Good", "Pod": 2, "Suite": 1}]
