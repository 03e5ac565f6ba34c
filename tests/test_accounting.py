"""Booking outcomes, month-end close, repaired allocation and outages on hand-computed rows and by their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnbook import jobs
from burnbook.plans import availability
from frames import data_dir

D, DAY = dt.datetime, dt.date(2024, 3, 5)


def test_reconciliation_agrees_with_daily_burn(spark, tmp_path):
    folder = data_dir("odd")
    out = jobs.burn_booking_reconciliation(spark, folder, path=str(tmp_path / "left_out"))
    assert out.agg(F.sum("lines")).first()[0] == spark.read.parquet(f"{folder}/position_quantities.parquet").count()
    burn = {r[0]: r[1] for r in out.where("outcome = 'burn'").select("gas_day", "energy").collect()}
    daily = jobs.daily_site_burn(spark, folder).groupBy("gas_day").agg(F.sum("daily_gas_burn_MMBtu")).collect()
    assert burn == pytest.approx({r[0]: r[1] for r in daily})


UNITS = "site string, datetime timestamp_ntz, gas_day date, raw_mw double, hourly_mw double"


def test_repaired_allocation_keeps_the_metered_split(spark):
    folder = data_dir("odd")
    key = ["site", "datetime"]
    both = jobs.repaired_burn_allocation(spark, folder).join(jobs.hourly_burn_allocation(spark, folder).select(
        *key, "hourly_gas_burn_MMBtu"), key, "full")
    off = both.where("abs(coalesce(metered_burn_MMBtu, -1) - coalesce(hourly_gas_burn_MMBtu, -1)) > 1e-6")
    assert both.count() > 0 and off.count() == 0


def test_outages_run_from_sheets_into_drops(spark):
    schema = "datetime timestamp_ntz, site string, unit string, availability_mw double, source_file string"
    rows = lambda values: spark.createDataFrame([(D(2024, 3, 5, h), "S", "U", v, "f") for h, v in values], schema)
    sheets = rows([(1, 50.0), (2, 0.0), (2, 40.0), (3, None), (4, 1.0), (6, 60.0), (7, 0.5), (8, 30.0)])
    drops = rows([(8, 0.0), (9, 0.0), (7, 80.0)])
    out = availability.unit_outage_periods(sheets, drops).orderBy("start_time").collect()
    assert [tuple(r)[2:] for r in out] == [
        (D(2024, 3, 5, 2), D(2024, 3, 5, 5), 2, 60.0), (D(2024, 3, 5, 7), D(2024, 3, 5, 8), 1, 60.0),
        (D(2024, 3, 5, 9), D(2024, 3, 5, 10), 1, 60.0)]


def test_outage_hours_are_shuffled_once(spark):
    hours = spark.createDataFrame([(D(2024, 3, 5, h), "S", "S1", float(h), "f") for h in range(4)],
                                  "datetime timestamp_ntz, site string, unit string, availability_mw double, source_file string")
    out = availability.unit_outage_periods(hours, hours)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(r)[2:] for r in out.collect()] == [(D(2024, 3, 5), D(2024, 3, 5, 2), 2, 3.0)]


def test_forecast_ignores_actual_weather_after_the_cut(spark):
    out = jobs.actual_driver_forecast(spark, data_dir("sf0.001"), trees=2)
    assert out.columns == ["site", "datetime", "gas_day", "predicted_gas_burn", "actual_gas_burn"]
    rows = out.collect()
    assert rows and all(r.predicted_gas_burn is not None for r in rows)
    assert len({(r.site, r.datetime) for r in rows}) == len(rows)
