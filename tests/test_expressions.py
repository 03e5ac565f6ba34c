"""Scalar expressions on hand-computed cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from burnbook.functions import expressions as X

D = dt.datetime


def _one(spark, rows, schema, *cols):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*cols).collect()]


def test_hour_ending_stamps_gas_day_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), n) for n in (1, 9, 10, 24)], "day date, n int")
    ts = X.add_hours(F.col("day").cast("timestamp_ntz"), F.col("n"))
    got = df.select(ts.alias("t"), X.gas_day(ts).alias("g"), X.hour_end_label(ts).alias("he"),
                    X.hour_ending_label(ts).alias("lbl")).collect()
    assert [r.t for r in got] == [D(2024, 1, 2, 1), D(2024, 1, 2, 9), D(2024, 1, 2, 10), D(2024, 1, 3, 0)]
    assert [r.g for r in got] == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 2)]
    assert [r.he for r in got] == ["HE2", "HE10", "HE11", "HE1"]
    assert [r.lbl for r in got] == ["he01", "he09", "he10", "he24"]


def test_gas_day_start_and_serial_dates(spark):
    got = _one(spark, [(D(2024, 1, 2, 8, 59), 46242.041666), (D(2024, 1, 2, 9, 0), 1e12)],
               "t timestamp_ntz, s double", X.gas_day_start("t"), X.from_serial_date("s"))
    assert got[0] == (D(2024, 1, 1, 9), D(2026, 8, 8, 1))
    assert got[1] == (D(2024, 1, 2, 9), None)


def test_lenient_numbers_and_stamps(spark):
    rows = [(" 12.5 ",), ("12d",), ("inf",), ("",), (None,), ("NaN",), ("10/1/2024 0:00",)]
    got = _one(spark, rows, "v string", X.to_number("v"), X.parse_timestamp("v", ["M/d/yyyy H:mm"]))
    assert [g[0] for g in got] == [12.5, None, None, None, None, None, None]
    assert got[-1][1] == D(2024, 10, 1, 0, 0)


def test_row_sum_mean_and_zero_mask(spark):
    rows = [(1.0, None, 3.0), (None, None, None), (-5.0, 0.0, 5.0), (0.0, 0.0, 0.0)]
    cols = ["a", "b", "c"]
    got = _one(spark, rows, "a double, b double, c double", X.row_sum(cols), X.row_sum(cols, 1), X.row_mean(cols),
               X.mask_zero_sum(X.row_mean(cols), cols))
    assert got[0] == (4.0, 4.0, 2.0, 2.0)
    assert got[1] == (0.0, None, None, None)
    assert got[2][3] is None and got[3][3] is None


def test_constrain_prediction(spark):
    rows = [(100.0, 1.0), (100.0, 100.0), (100.0, 300.0), (100.0, None), (-10.0, 100.0)]
    got = _one(spark, rows, "p double, a double", X.constrain_prediction("p", "a", 200.0, 8.0))
    assert [g[0] for g in got] == [0.0, 50.0, 100.0, None, 0.0]


def test_ratios_never_divide_by_zero(spark):
    got = _one(spark, [(10.0, 0.0), (10.0, None), (10.0, 4.0)], "b double, g double", X.heat_rate("b", "g"))
    assert [g[0] for g in got] == [None, None, 2.5]


def test_header_normalization_and_last_parentheses(spark):
    got = _one(spark, [(" asgv1  -  High Effective  Limit ", " Wind Zone 1 (WINDGEN_HOURLY) ")], "h string, k string",
               X.normalize_header("h"), X.last_parenthesised(F.trim("k")))
    assert got == [("asgv1 - high effective limit", "WINDGEN_HOURLY")]


def test_literal_lookups(spark):
    df = spark.createDataFrame([(" sage asgv ", "CNTR.X.ASGV1 - Net Generation", "asgv12"), ("Other", "Station", "ZZ1")],
                               "area string, series string, unit string")
    got = df.select(X.map_area_to_site("area", {"Sage ASGV": "ASGV"}),
                    X.classify_series("series", [("asgv", "ASGV"), ("ASGV1", "OTHER")]),
                    X.site_from_unit("unit", ["AS", "ASGV"])).collect()
    assert [tuple(r) for r in got] == [("ASGV", "ASGV", "ASGV"), ("OTHER", "N/A", None)]


def test_hour_ending_column_is_without_zone(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 2),)], "day date")
    for day in ("day", F.col("day")):
        got = days.select(X.hour_ending_ts(day, 24).alias("t"))
        assert got.dtypes == [("t", "timestamp_ntz")] and got.first()["t"] == D(2024, 1, 3)
