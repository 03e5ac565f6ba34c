"""Rolling heat rate, drop-to-drop availability revisions and feed error on small hand-built frames."""

from __future__ import annotations

import datetime as dt

from burnbook.plans import trends

D = dt.date
T = dt.datetime


def test_heat_rate_window_is_calendar_days_and_skips_days_without_burn(spark):
    rows = [("S", D(2024, 1, 1), 100.0, 10.0),
            ("S", D(2024, 1, 2), None, 50.0),     # no burn booked: its generation is not counted
            ("S", D(2024, 1, 7), 300.0, 20.0),
            ("S", D(2024, 1, 8), 90.0, 10.0),     # day 1 has left the seven-day window
            ("S", D(2024, 1, 9), 0.0, 0.0),       # zero generation: no daily rate
            ("R", D(2024, 1, 8), 30.0, 10.0)]     # another site never mixes in
    df = spark.createDataFrame(rows, "site string, gas_day date, daily_gas_burn_MMBtu double, "
                                     "daily_site_gen_mw double")
    got = {(r.site, r.gas_day): r for r in trends.heat_rate_trend(df).collect()}
    assert got[("S", D(2024, 1, 2))].gas_per_mw_window == 10.0
    assert got[("S", D(2024, 1, 7))].days_with_burn == 2
    assert got[("S", D(2024, 1, 7))].gas_per_mw_window == 400.0 / 30.0
    assert got[("S", D(2024, 1, 8))].burn_window == 390.0 and got[("S", D(2024, 1, 8))].gen_window == 30.0
    assert got[("S", D(2024, 1, 9))].gas_per_mw is None
    assert got[("S", D(2024, 1, 9))].days_with_burn == 3
    assert got[("R", D(2024, 1, 8))].gas_per_mw_window == 3.0 and got[("R", D(2024, 1, 8))].outside_band
    assert got[("S", D(2024, 1, 1))].outside_band is False and got[("S", D(2024, 1, 7))].outside_band is False


def test_drop_changes_compare_successive_versions_of_each_hour(spark):
    h = T(2025, 1, 1, 0)
    cells = []

    def sheet(path, modified, values):
        cells.append((path, "Availability", 0, 0, None, "DateTime", modified))
        cells.append((path, "Availability", 0, 1, None, "AB1 - High Effective Limit", modified))
        for i, v in enumerate(values, start=1):
            cells.append((path, "Availability", i, 0, "DateTime", f"2025-01-01 0{i - 1}:00:00", modified))
            cells.append((path, "Availability", i, 1, "AB1 - High Effective Limit", v, modified))

    sheet("forecast/AB/avail_20250101_0800.xlsx", T(2024, 12, 31, 8), ["100", "100"])
    sheet("forecast/AB/avail_20250101_1200.xlsx", T(2024, 12, 31, 12), ["120", "n/a", "90"])
    sheet("forecast/AB/~$avail_20250101_1200.xlsx", T(2024, 12, 31, 13), ["999"])  # lock file: never read
    df = spark.createDataFrame(cells, "source_file string, sheet string, row_no bigint, col_no int, name string, "
                                      "value string, modified_at timestamp_ntz")
    rules = spark.createDataFrame([(1, "AB", "AB")], "rule_no bigint, pattern string, site string")
    got = {(r.datetime, r.version): r for r in trends.availability_drop_changes(df, rules).collect()}
    assert len(got) == 5
    first = got[(h, 1)]
    assert first.previous_file is None and first.change_mw is None and first.availability_mw == 100.0
    assert got[(h, 2)].change_mw == 20.0 and got[(h, 2)].previous_file.endswith("0800.xlsx")
    # An unreadable value counts as nothing declared for that unit.
    assert got[(h + dt.timedelta(hours=1), 2)].availability_mw == 0.0
    assert got[(h + dt.timedelta(hours=2), 1)].availability_mw == 90.0


def test_feed_error_pairs_each_forecast_with_its_actual(spark):
    f_cols = ["load_forecast", "net_load_forecast", "wind_forecast", "temperature_forecast",
              "wind_speed_forecast", "total_offline_forecast"]
    a_cols = ["load_actual", "net_load_actual", "wind_actual", "temperature_actual", "wind_speed_actual",
              "total_outages"]
    fc = spark.createDataFrame([(T(2025, 1, 1, 1), 10.0, 1.0, 5.0, 1.0, 2.0, 3.0),
                                (T(2025, 1, 1, 2), 20.0, 1.0, None, 1.0, 2.0, 3.0),
                                (T(2025, 2, 1, 1), 30.0, 1.0, 5.0, 1.0, 2.0, 3.0)],
                               ["datetime", *f_cols])
    ac = spark.createDataFrame([(T(2025, 1, 1, 1), 12.0, 1.0, 4.0, 1.0, 2.0, 3.0),
                                (T(2025, 1, 1, 2), 16.0, 1.0, 4.0, 1.0, 2.0, 3.0)],
                               ["datetime", *a_cols])
    got = {(r.month, r.measure): r for r in trends.feed_forecast_error(fc, ac).collect()}
    assert got[(D(2025, 1, 1), "load")].mae == 3.0 and got[(D(2025, 1, 1), "load")].bias == 1.0
    assert got[(D(2025, 1, 1), "wind")].hours == 1
    assert (D(2025, 2, 1), "load") not in got  # no actual for that month yet
