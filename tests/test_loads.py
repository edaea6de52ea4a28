"""Stored base tables, database and CSV round trips, run-by-run merges."""

from __future__ import annotations

import tempfile

import pytest


def test_staged_csv_drops_the_same_rows_for_every_projection(spark):
    import os

    from aerolens.sources.staged_csv import load_staged_csv
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up staged rows: doubled quotes, a bad integer, an extra field, a
    # missing field; only the first is well formed
    text = (
        "review_id,staged_at,airline,header,name,country,published_text,rating,"
        "verify,review_value,comment\n"
        '1,2024-01-01T00:00:00.000000,a,"say ""hi""",n,c,p,5,v,"[\'x\']",ok\n'
        "x2,2024-01-01T00:00:00.000000,a,h,n,c,p,5,v,r,bad integer\n"
        "3,2024-01-01T00:00:00.000000,a,h,n,c,p,5,v,r,extra,field\n"
        "4,2024-01-01T00:00:00.000000,a,h,n,c,p,5,v,r\n")
    os.makedirs(f"{folder}/csv")
    with open(f"{folder}/csv/part-0.csv", "w") as fh:
        fh.write(text)
    df = load_staged_csv(spark, f"{folder}/csv", f"{folder}/parsed")
    assert df.count() == 1
    assert [r.review_id for r in df.select("review_id").collect()] == [1]
    assert [r.comment for r in df.select("comment").collect()] == ["ok"]
    assert df.first().header == 'say "hi"'
