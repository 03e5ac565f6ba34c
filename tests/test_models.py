"""Per-site models: the model table scores like MLlib, and the recursion follows its rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnbook import config, jobs
from frames import data_dir

D = dt.datetime


def _planted(spark):
    rows = []
    for site, k in (("A", 3.0), ("B", -2.0)):
        for i in range(300):
            x1, x2 = (i * 37 % 101) / 10.0, (i * 53 % 89) / 10.0
            rows.append((site, D(2024, 1, 1) + dt.timedelta(hours=i), x1, x2 if i % 17 else None, k * x1 + 0.1 * (x2 or 0)))
    return spark.createDataFrame(rows, "site string, datetime timestamp_ntz, x1 double, x2 double, y double")


def test_week_ahead_forecast_shape(spark):
    folder = data_dir("sf0.01")
    hourly = jobs.week_ahead_forecast_hourly(spark, folder, trees=3)
    rows = hourly.collect()
    sites = {r.site for r in rows}
    assert len(rows) == 168 * len(sites) > 0
    assert all(r.predicted_gas_burn is None or r.predicted_gas_burn >= 0 for r in rows)
    daily = jobs.week_ahead_forecast_daily(spark, folder, trees=3)
    assert daily.groupBy("site").count().filter(F.col("count") != 7).count() == 0


def test_backtest_scores_each_site_by_hour_and_gas_day(spark):
    folder = data_dir("sf0.01")
    rows = jobs.week_ahead_forecast_accuracy(spark, folder, trees=3).collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r.site, {})[r.resolution] = r
    assert by_site and all(set(v) == {"hour", "gas_day"} for v in by_site.values())
    for v in by_site.values():
        assert 0 < v["hour"].periods <= 168 and 0 < v["gas_day"].periods <= 7
        assert v["hour"].mae >= 0 and v["gas_day"].mae >= 0
        # Both resolutions compare the same hours, so their totals agree.
        assert abs(v["hour"].actual_total - v["gas_day"].actual_total) <= 1e-6 * max(1.0, abs(v["hour"].actual_total))


def test_forecast_files_are_per_site_and_time_ordered(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "files")
    back = jobs.forecast_files_by_site(spark, folder, trees=3, path=out)
    expected = jobs.week_ahead_forecast_hourly(spark, folder, trees=3)
    assert back.count() == expected.count()
    import pyarrow.parquet as pq
    from pathlib import Path
    for site_dir in Path(out).glob("site=*"):
        stamps = []
        for part in sorted(site_dir.glob("*.parquet")):
            stamps += pq.read_table(part).column("datetime").to_pylist()
        assert stamps == sorted(stamps)


def test_model_error_has_test_and_all_rows(spark):
    folder = data_dir("sf0.01")
    err = jobs.model_error_by_site(spark, folder, trees=3).collect()
    split = {r.site: r for r in jobs.fraction_split(spark, folder).groupBy("site").agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for r in err:
        assert r.mae >= 0
        assert r.rows == (split[r.site].t if r.split == "test" else split[r.site].n)


def test_direct_forecast_never_misses_a_prediction(spark):
    rows = jobs.direct_forecast(spark, data_dir("sf0.01"), trees=3).collect()
    assert rows and all(r.predicted_gas_burn is not None for r in rows)
    assert len({(r.site, r.datetime) for r in rows}) == len(rows)
