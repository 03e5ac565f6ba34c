"""The daily operating report on hand-computed hours, and the burn ledger across arrivals and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnbook import jobs
from burnbook.plans.operations import daily_operations_report
from burnbook.streaming import burn_ledger
from frames import data_dir

D = dt.datetime


def test_hours_count_for_the_day_they_begin_in(spark):
    # Made-up hours; the one that ends at midnight belongs to the fifth.
    hours = [(D(2024, 3, 5, 23), 10.0, 70.0), (D(2024, 3, 6), 30.0, None), (D(2024, 3, 6, 1), 0.0, None)]
    allocated = spark.createDataFrame([("S", *h) for h in hours],
                                      "site string, datetime timestamp_ntz, repaired_gen_mw double, repaired_burn_MMBtu double")
    available = spark.createDataFrame([("S", D(2024, 3, 5, 23), 60.0)], "site string, datetime timestamp_ntz, availability_mw double")
    forecast = spark.createDataFrame([(D(2024, 3, 5, 22), 50.0), (D(2024, 3, 5, 23), 80.0)], "datetime timestamp_ntz, temperature_forecast double")
    actual = spark.createDataFrame([(D(2024, 3, 5, 23), 60.0)], "datetime timestamp_ntz, temperature_actual double")
    rows = {r.day.day: tuple(r)[2:] for r in daily_operations_report(allocated, available, forecast, actual).collect()}
    assert rows == {5: (2, 40.0, 30.0, 23, 2, 70.0, 60.0, 0.5, 55.0), 6: (1, 0.0, 0.0, 0, 0, None, None, None, None)}


def test_report_totals_agree_with_the_allocation(spark):
    total = jobs.repaired_burn_allocation(spark, data_dir("odd")).agg(F.count("*"), F.sum("repaired_gen_mw")).first()
    report = jobs.daily_operations_report(spark, data_dir("odd"))
    assert tuple(report.agg(F.sum("hours"), F.sum("generation_mwh")).first()) == pytest.approx(tuple(total))
    assert report.count() == report.select("site", "day").distinct().count()


def as_dict(rows):
    return {(r.site, r.gas_day): r.burn_MMBtu for r in rows.collect()}


def test_ledger_takes_up_each_line_once(spark, tmp_path):
    tables = [spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("gas_trades", "trade_positions", "position_quantities", "area_sites")]
    trades, positions, quantities, areas = tables
    landing, target, progress = (str(tmp_path / n) for n in ("landing", "versions", "progress"))
    assert burn_ledger.read_ledger(spark, target).count() == 0
    # Corrections arrive first here, bookings in two later runs, and the last run finds nothing new.
    midnight = F.col("begtime") == F.date_trunc("day", "begtime")
    half = F.pmod(F.xxhash64("position", "begtime"), F.lit(2)) == 0
    for drop in (quantities.where(~midnight), quantities.where(midnight & half), quantities.where(midnight & ~half), None):
        if drop is not None:
            drop.write.mode("append").parquet(landing)
        arriving = spark.readStream.schema(quantities.schema).parquet(landing)
        burn_ledger.keep_ledger(trades, positions, arriving, areas, target, progress).awaitTermination()
    ledger = burn_ledger.read_ledger(spark, target)
    daily = jobs.daily_site_burn(spark, data_dir("odd")).collect()
    assert as_dict(ledger) == pytest.approx({(r.site, r.gas_day): r.daily_gas_burn_MMBtu for r in daily})
    assert ledger.agg(F.sum("corrections")).first()[0] > 0
    assert as_dict(jobs.live_burn_ledger(spark, data_dir("odd"), str(tmp_path / "job"))) == pytest.approx(as_dict(ledger))
