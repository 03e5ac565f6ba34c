"""Wide-frame helpers: header normalisation, drifting unions, unit unpivots and casts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnbook.operators import reshape


def test_normalize_headers_merges_collisions(spark):
    df = spark.createDataFrame([(1, None, 3), (4, 5, None)], "`DateTime ` int, ` A  b` int, `a B` int")
    out = reshape.normalize_headers(df)
    assert out.columns == ["datetime", "a b"]
    assert [tuple(r) for r in out.orderBy("datetime").collect()] == [(1, 3), (4, 5)]


def test_union_drifting_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2)], "t int, X int")
    b = spark.createDataFrame([(3, 4)], "T int, y int")
    got = sorted(tuple(r) for r in reshape.union_drifting([a, b]).select("t", "x", "y").collect())
    assert got == [(1, 2, None), (3, None, 4)]
    assert reshape.union_drifting([]) is None


def test_unpivot_units_names_units_by_header(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), 10.0, 20.0, "note")],
                               "datetime timestamp_ntz, `ab1 - High Effective Limit` double, "
                               "`AB2 -  high effective limit ` double, Notes string")
    got = sorted((r.unit, r.availability_mw) for r in reshape.unpivot_units(df, ["datetime"]).collect())
    assert got == [("AB1", 10.0), ("AB2", 20.0)]


def test_select_project_and_series_filters(spark):
    df = spark.createDataFrame([("A - Net Generation", 1.0, 2.0), ("B - Station Service", 3.0, 4.0)],
                               "loadshape string, he01 double, he02 double")
    assert reshape.select_matching(df, prefix="he", keep=["loadshape"]).columns == ["loadshape", "he01", "he02"]
    assert reshape.select_matching(df, suffix="02", drop=True).columns == ["loadshape", "he01"]
    assert reshape.project(df, lead=["he02"], rename={"he02": "x"}).columns == ["x", "loadshape", "he01"]
    assert reshape.filter_series(df, like=["%Net Generation%"]).count() == 1
    assert reshape.filter_series(df, names=["B - Station Service"]).count() == 1


def test_sort_panel_puts_missing_last(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3)], "a int, b int")
    assert [r.b for r in reshape.sort_panel(df, ["a"], False).collect()] == [2, 3, 1]


def test_strict_cast_raises_on_junk(spark):
    df = spark.createDataFrame([("1.5",), ("junk",)], "v string")
    with pytest.raises(Exception):
        reshape.cast_schema(df, {"v": "double"}).collect()


def test_rebuild_and_format_timestamps(spark):
    df = spark.createDataFrame([(2024, 1, 2, 13)], "y int, m int, d int, h int")
    r = df.select(reshape.rebuild_timestamp(F.col("y"), F.col("m"), F.col("d"), F.col("h")).alias("t")).first()
    assert r.t == dt.datetime(2024, 1, 2, 13)
    assert df.select(reshape.format_minute(reshape.rebuild_timestamp(
        F.col("y"), F.col("m"), F.col("d"), F.col("h")))).first()[0] == "2024-01-02 13:00"


def test_unpivot_hours_numbers_columns_and_keeps_empty_cells(spark):
    from burnbook.operators.reshape import unpivot_hours

    df = spark.createDataFrame([("a", 1.0, None, 3.0)], "id string, h1 double, h2 double, h3 double")
    got = [(r.id, r.hour_no, r.hourly_mw) for r in unpivot_hours(df, ["id"], ["h1", "h2", "h3"]).collect()]
    assert sorted(got, key=lambda t: t[1]) == [("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0)]
