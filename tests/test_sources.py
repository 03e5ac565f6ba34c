"""Decoding landed availability cells and feed payloads, and file round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from burnbook import jobs
from burnbook.plans import availability, history, market
from frames import data_dir

D = dt.datetime
CELLS = "source_file string, sheet string, row_no bigint, col_no int, name string, value string, modified_at timestamp_ntz"


def _cells(grid_by_file):
    rows = []
    for (path, sheet), grid in grid_by_file.items():
        for r, line in enumerate(grid):
            for c, v in enumerate(line):
                rows.append((path, sheet, r, c, None if r == 0 else grid[0][c], v, D(2024, 2, 1)))
    return rows


def test_values_follow_header_names_whatever_the_order(spark):
    # Made-up sheets: the same two units in opposite column order, stamps in three notations.
    cells = spark.createDataFrame(_cells({
        ("availability/AB/AB_2024_01.csv", None): [
            ["DateTime", "AB1 - High Effective Limit", "ab2 -  high effective limit "],
            ["1/1/2024 0:00", "10", "20"], ["Total", "10", "20"]],
        ("availability/AB/AB_2024_02.xlsx", "Avail Summary"): [
            [" Date Time ", "AB2 - HIGH EFFECTIVE LIMIT", "Notes", "AB1 - High Effective Limit"],
            ["2024-02-01 00:00:00", "21", "x", " 11 "], ["45323.041666", "n/a", "", "12"]],
        ("availability/AB/AB_2024_02.xlsx", "Notes"): [["Prepared by desk"], ["ignore"]],
    }), CELLS)
    rules = spark.createDataFrame([(1, "AB", "AB"), (2, "A", "A")], "rule_no bigint, pattern string, site string")
    got = sorted((r.datetime, r.unit, r.site, r.availability_mw)
                 for r in availability.unit_availability_hourly(cells, rules).collect())
    assert got == [
        (D(2024, 1, 1, 0), "AB1", "AB", 10.0), (D(2024, 1, 1, 0), "AB2", "AB", 20.0),
        (D(2024, 2, 1, 0), "AB1", "AB", 11.0), (D(2024, 2, 1, 0), "AB2", "AB", 21.0),
        (D(2024, 2, 1, 1), "AB1", "AB", 12.0), (D(2024, 2, 1, 1), "AB2", "AB", None)]
    sites = {(r.datetime, r.site): r.availability_mw for r in availability.site_totals(
        availability.unit_availability_hourly(cells, rules)).collect()}
    assert sites[(D(2024, 2, 1, 1), "AB")] == 12.0
    bad = {r.source_file: (r.unparsed_rows, r.future_rows) for r in availability.bad_availability_stamps(cells).collect()}
    assert bad == {"availability/AB/AB_2024_01.csv": (1, 0)}


def test_newest_drop_wins_and_lock_files_are_ignored(spark):
    rows = [("forecast/AB/avail_1.xlsx", "Availability", 0, 0, None, "DateTime", D(2024, 1, 1)),
            ("forecast/AB/avail_2.xlsx", "Availability", 0, 0, None, "DateTime", D(2024, 1, 2)),
            ("forecast/AB/~$avail_3.xlsx", "Sheet1", 0, 0, None, "x", D(2024, 1, 3)),
            ("forecast/CD/~$lock.xlsx", "Sheet1", 0, 0, None, "x", D(2024, 1, 3))]
    got = availability.newest_availability_drops(spark.createDataFrame(rows, CELLS)).collect()
    assert [(r.folder, r.source_file, r.versions) for r in got] == [("forecast/AB/", "forecast/AB/avail_2.xlsx", 2)]


def _payloads(spark, bodies):
    rows = [(i + 1, feed, D(2024, 1, 1), fetched, json.dumps(body)) for i, (feed, fetched, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id bigint, feed string, period_start timestamp_ntz, "
                                       "fetched_at timestamp_ntz, body string")


def test_feed_measures_and_latest_record(spark):
    # Made-up vendor records: padded keys, junk values, a repeated hour, an unreadable stamp.
    rec = {"DATETIME": "1/1/2024 1:00:00", "A (LOAD_FORECAST)": "100", "A (NET_LOAD_FORECAST_CURRENT)": "90",
           "Z1 (WINDFCST_HOURLY)": "1", " Z2 (WINDFCST_HOURLY) ": "N/A", "Z3 (WINDFCST_HOURLY)": "3",
           "S1 (WSI_FC15_FEEL)": "10", "S2 (WSI_FC15_FEEL)": None, "W (WSI_FC15_WIND)": "--",
           "A (NG_CAPACITY_OFFLINE)": "5", "A (COAL_CAPACITY_OFFLINE)": ""}
    later = dict(rec, **{"A (LOAD_FORECAST)": "6"})
    payloads = _payloads(spark, [("forecast", D(2024, 1, 1), [rec, {"DATETIME": ""}, later])])
    got = market.market_forecast_hourly(payloads).orderBy("record_no").collect()
    first = got[0]
    assert first.datetime == D(2024, 1, 1, 0) and first.load_forecast == 100.0 and first.net_load_forecast == 90.0
    assert first.wind_forecast == 4.0 and first.temperature_forecast == 10.0 and first.wind_speed_forecast is None
    assert first.offline_ng_forecast == 5.0 and first.total_offline_forecast is None
    assert got[1].datetime is None and got[1].wind_forecast == 0.0
    latest = market.latest_per_hour(market.forecast_records(payloads), market.FORECAST_MEASURES).collect()
    assert len(latest) == 1 and latest[0].load_forecast == 6.0


def test_actual_feed_blanks_zero_sums_and_drops_bad_stamps(spark):
    # Made-up vendor records.
    rec = {"DATETIME": "1/2/2024 0:00:00", "Z1 (WINDGEN_HOURLY)": "0", "Z2 (WINDGEN_HOURLY)": "0",
           "S1 (WSI_TRADER_FEELS_TEMP)": "-5", "S2 (WSI_TRADER_FEELS_TEMP)": "0", "S3 (WSI_TRADER_FEELS_TEMP)": "5",
           "A (NG_CAPACITY_OFFLINE)": "2", "A (COAL_CAPACITY_OFFLINE)": "3"}
    payloads = _payloads(spark, [("actual", D(2024, 2, 1), [rec, {"DATETIME": "junk"}])])
    got = market.market_actual_hourly(payloads).collect()
    assert len(got) == 1
    r = got[0]
    assert r.datetime == D(2024, 1, 1, 23) and r.wind_actual is None and r.temperature_actual is None
    assert r.total_outages == 5.0


def test_history_snapshot_round_trip_is_exact(spark):
    folder = data_dir("sf0.001")
    original = sorted(jobs.history_frame(spark, folder).collect(), key=lambda r: (r.site, r.datetime))
    reloaded = sorted(jobs.history_snapshot_export(spark, folder).collect(), key=lambda r: (r.site, r.datetime))
    assert len(original) == len(reloaded) > 0
    for a, b in zip(original, reloaded):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-12 * abs(x))


def _same(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-9 * max(abs(a), 1))


def _assert_same_rows(after, before):
    assert set(after) == set(before)
    for key, row in before.items():
        assert all(_same(x, y) for x, y in zip(row, after[key], strict=True)), key


def test_rerun_of_any_range_on_unchanged_inputs_changes_nothing(spark, tmp_path):
    folder, path = data_dir("sf0.001"), str(tmp_path / "history")
    rows = lambda: {(r.site, r.datetime): r for r in history.read_history(spark, path).collect()}
    jobs.site_history_hourly(spark, folder, path=path)
    before = rows()
    start = min(k[1] for k in before).date() + dt.timedelta(days=3)
    for first, last in ((start, start + dt.timedelta(days=2)), (start, None), (None, start)):
        jobs.site_history_hourly(spark, folder, first, last, path=path)
        _assert_same_rows(rows(), before)


def test_stopped_rerun_is_finished_by_the_next_one(spark, tmp_path, monkeypatch):
    folder, path = data_dir("sf0.001"), str(tmp_path / "history")
    rows = lambda: {(r.site, r.datetime): r for r in history.read_history(spark, path).collect()}
    jobs.site_history_hourly(spark, folder, path=path)
    before = rows()
    start = min(k[1] for k in before).date() + dt.timedelta(days=3)

    def stopped(*_):
        first_month = next(p for p in sorted((tmp_path / "history").glob("year=*/month=*")))
        first_month.rename(tmp_path / "lost")  # as if the run had stopped after Spark deleted a month
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(history, "_apply", stopped)
        jobs.site_history_hourly(spark, folder, start, start, path=path)
    jobs.site_history_hourly(spark, folder, start, start, path=path)
    _assert_same_rows(rows(), before)


def test_history_does_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    key = lambda r: (r.site, r.datetime)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(jobs.history_frame(spark, folder).collect(), key=key)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    seven = sorted(jobs.history_frame(spark, folder).collect(), key=key)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(one) == len(seven)
    for a, b in zip(one, seven):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x)))
    assert len({key(r) for r in one}) == len(one)


def test_header_catalog_has_one_row_per_file_and_column(spark):
    # Made-up drop file whose two sheets share their columns.
    path = "forecast/ABC/avail_20240101_0000.xlsx"
    grid = [["DateTime", "ABC1 - High Effective Limit"], ["2024-01-01 00:00:00", "5"]]
    cells = spark.createDataFrame(_cells({(path, "Availability"): grid, (path, "Copy"): grid}), CELLS)
    rows = availability.availability_header_catalog(cells).collect()
    assert sorted((r.col_no, r.role) for r in rows) == [(0, "time"), (1, "unit")]
