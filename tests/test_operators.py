"""Window, allocation, audit and split operators on small hand-built frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from burnbook.operators import quality, windows
from burnbook.plans import burn, features, generation, history

D = dt.datetime


def _hours(n, start=D(2024, 1, 1, 1)):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def test_spike_repair_fills_within_series_only(spark):
    t = _hours(4)
    rows = [(t[0], "a", 100.0), (t[1], "a", 401.0), (t[2], "a", None), (t[3], "a", 400.0),
            (t[0], "b", None), (t[1], "b", 7.0)]
    units = spark.createDataFrame(rows, "datetime timestamp_ntz, loadshape string, hourly_mw double").select(
        "datetime", F.to_date("datetime").alias("gas_day"), F.lit("he01").alias("hour"), F.lit("S").alias("site"),
        "loadshape", "hourly_mw")
    got = {(r.loadshape, r.datetime): r.hourly_mw for r in generation.spike_repaired_generation(units).collect()}
    assert [got[("a", x)] for x in t] == [100.0, 100.0, 100.0, 400.0]
    assert [got[("b", x)] for x in t[:2]] == [None, 7.0]


def test_site_hours_summed_from_meter_rows(spark):
    days = [(D(2024, 1, 1), "A1", 1.0), (D(2024, 1, 1), "A1", 1.0), (D(2024, 1, 1), "A2", 2.0), (D(2024, 1, 1, 5), "A3", 4.0),
            (D(2024, 1, 2), "A1", None), (D(2024, 1, 2), "B1", 8.0), (D(2024, 1, 2), "unknown", 16.0), (D(2024, 1, 2), None, 32.0)]
    profile = spark.createDataFrame([(t, s, *[mw and mw * n for n in range(1, 25)]) for t, s, mw in days],
                                    "begtime timestamp_ntz, loadshape string, " + ", ".join(f"{h} double" for h in generation.RAW_HOURS))
    rules = spark.createDataFrame([(1, "A", "A"), (2, "B", "B")], "rule_no long, pattern string, site string")
    summed = generation.summed_site_hours(profile, rules)
    units = generation.unit_generation_hourly(profile, rules)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(summed) == rows(generation.site_generation_hourly(units))
    # Rows that begin at different hours meet in one stamp; hours without any value are 0.
    got = {(r.site, r.datetime): r.hourly_site_gen_mw for r in summed.collect()}
    assert got["A", D(2024, 1, 1, 6)] == 3 * 6 + 4 and got["A", D(2024, 1, 2, 6)] == 0


def test_spike_summary_counts_removed_filled_and_missing(spark):
    t = _hours(5)
    rows = [(t[0], "a", None), (t[1], "a", 100.0), (t[2], "a", 5000.0), (t[3], "a", None), (t[4], "a", 50.0),
            (t[0], "b", 10.0)]
    units = spark.createDataFrame(rows, "datetime timestamp_ntz, loadshape string, hourly_mw double").select(
        "datetime", F.to_date("datetime").alias("gas_day"), F.lit("he01").alias("hour"), F.lit("S").alias("site"),
        "loadshape", "hourly_mw")
    got = {r.loadshape: r for r in generation.spike_repair_summary(generation.spike_repaired_generation(units)).collect()}
    assert set(got) == {"a"}
    a = got["a"]
    assert (a.removed_readings, a.removed_mw, a.filled_readings, a.filled_mw, a.missing_readings) == (1, 5000.0, 2, 200.0, 1)


def test_lags_and_trailing_mean_count_rows(spark):
    df = spark.createDataFrame([("S", t, float(i + 1)) for i, t in enumerate(_hours(26))],
                               "site string, datetime timestamp_ntz, hourly_gas_burn_MMBtu double")
    rows = {r.hourly_gas_burn_MMBtu: r for r in features.burn_lags(df).collect()}
    assert rows[24.0].gas_lag_24 is None and rows[24.0].gas_roll_24 is None
    assert (rows[25.0].gas_lag_1, rows[25.0].gas_lag_24, rows[25.0].gas_roll_24) == (24.0, 1.0, 12.5)


def test_lags_never_read_later_rows(spark):
    base = [("S", t, float(i)) for i, t in enumerate(_hours(60))]
    changed = base[:40] + [("S", t, v * 100) for _, t, v in base[40:]]
    schema = "site string, datetime timestamp_ntz, hourly_gas_burn_MMBtu double"
    a = {r.datetime: r for r in features.burn_lags(spark.createDataFrame(base, schema)).collect()}
    b = {r.datetime: r for r in features.burn_lags(spark.createDataFrame(changed, schema)).collect()}
    for t in _hours(41):
        assert (a[t].gas_lag_1, a[t].gas_lag_24, a[t].gas_roll_24) == (b[t].gas_lag_1, b[t].gas_lag_24, b[t].gas_roll_24)


def test_allocation_spreads_burn_by_generation(spark):
    day = dt.date(2024, 1, 1)
    rows = [("S", day, D(2024, 1, 1, 10 + i), g, 800.0) for i, g in enumerate((10.0, 30.0, 0.0))]
    rows += [("Z", day, D(2024, 1, 1, 10) + dt.timedelta(hours=i), 0.0, 240.0) for i in range(24)]
    df = history.with_daily_generation(spark.createDataFrame(
        rows, "site string, gas_day date, datetime timestamp_ntz, hourly_site_gen_mw double, daily_gas_burn_MMBtu double"))
    plain = {(r.site, r.datetime): r.hourly_gas_burn_MMBtu for r in history.allocate_daily_to_hourly(df).collect()}
    even = {(r.site, r.datetime): r.hourly_gas_burn_MMBtu for r in history.allocate_daily_to_hourly(df, "even").collect()}
    assert [plain[("S", D(2024, 1, 1, h))] for h in (10, 11, 12)] == [200.0, 600.0, 0.0]
    assert plain[("Z", D(2024, 1, 1, 10))] is None and even[("Z", D(2024, 1, 1, 10))] == 10.0


def test_burn_counts_only_active_burn_lines_and_merges_areas(spark):
    trades = spark.createDataFrame([(1, "Confirmed"), (2, "Void"), (3, None)], "trade bigint, tradestatus string")
    positions = spark.createDataFrame([
        (10, 1, " sage asgv ", "Burn"), (11, 1, "SAGE ASGV EAST", "Burn"), (12, 2, "Sage ASGV", "Burn"),
        (13, 3, "Sage ASGV", "Burn"), (14, 1, "Sage ASGV", "Hedge"), (15, 1, "Cedar Storage", "Burn"),
        (16, 1, "Unknown Area", "Burn")], "position bigint, trade bigint, marketarea string, strategy string")
    day = D(2024, 1, 5)
    quantities = spark.createDataFrame([
        (10, day, 100.0, True), (11, day, 50.0, True), (11, day, None, True), (12, day, 7.0, True),
        (13, day, 7.0, True), (14, day, 7.0, True), (15, day, 7.0, True), (10, day, 9.0, False),
        (16, day, 3.0, True), (99, day, 1.0, True)],
        "position bigint, begtime timestamp_ntz, energy double, posstatus boolean")
    areas = spark.createDataFrame([("Sage ASGV", "ASGV", False), ("Sage ASGV East", "ASGV", False),
                                   ("Cedar Storage", None, True)], "marketarea string, site string, excluded boolean")
    lines = burn.burn_quantity_lines(trades, positions, quantities, areas)
    got = {(r.site, r.gas_day): r.daily_gas_burn_MMBtu for r in burn.daily_site_burn(lines).collect()}
    assert got == {("ASGV", dt.date(2024, 1, 5)): 150.0, ("UNKNOWN AREA", dt.date(2024, 1, 5)): 3.0}


def test_subhourly_rows_are_summed_not_averaged(spark):
    row = [D(2024, 1, 1), "X.Y.HUB1 - Net Generation-5m"] + [2.0] * 24
    cols = ", ".join(f"he{n} double" for n in range(1, 25))
    profile = spark.createDataFrame([tuple(row)] * 12, f"begtime timestamp_ntz, loadshape string, {cols}")
    got = generation.subhourly_rollup(profile).collect()
    assert len(got) == 1 and got[0].he01 == 24.0 and got[0].he24 == 24.0


def test_describe_by_quartiles(spark):
    df = spark.createDataFrame([("S", v) for v in (1.0, 2.0, 3.0, 10.0, None)], "site string, v double")
    r = quality.describe_by(df, ["site"], "v").collect()[0]
    assert (r["count"], r["mean"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (4, 4.0, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert abs(r["std"] - 4.0825) < 1e-4


def test_heat_rate_band_lists_everything_outside(spark):
    rows = [("S", D(2024, 1, 1, h), rate, 1.0, 100.0) for h, rate in enumerate((5.0, 5.1, 20.0, None))]
    df = spark.createDataFrame(rows, "site string, datetime timestamp_ntz, hourly_gas_burn_MMBtu double, "
                                     "hourly_site_gen_mw double, daily_site_gen_mw double")
    inside = [r.hourly_gas_burn_MMBtu for r in quality.heat_rate_band(df).collect()]
    outside = sorted((r.hourly_gas_burn_MMBtu or -1) for r in quality.heat_rate_band(df, invert=True).collect())
    assert inside == [5.1] and outside == [-1, 5.0, 20.0]


def test_fill_gaps_never_crosses_sites(spark):
    t = _hours(4)
    rows = [("A", t[0], None), ("A", t[1], 5.0), ("A", t[2], None), ("A", t[3], 7.0),
            ("B", t[0], None), ("B", t[1], None)]
    df = spark.createDataFrame(rows, "site string, datetime timestamp_ntz, availability_mw double")
    got = {(r.site, r.datetime): (r.availability_mw, r.filled)
           for r in windows.fill_gaps(df, ["site"], "availability_mw", flag="filled").collect()}
    assert [got[("A", x)] for x in t] == [(5.0, True), (5.0, False), (5.0, True), (7.0, False)]
    assert got[("B", t[0])] == (None, True)


def test_top_k_and_history_tail(spark):
    df = spark.createDataFrame([("S", t, float(i % 5)) for i, t in enumerate(_hours(10))],
                               "site string, datetime timestamp_ntz, b double")
    top = windows.top_k(df, ["site"], [F.desc("b"), F.asc("datetime")], 3).orderBy("rank").collect()
    assert [(r.b, r.datetime.hour) for r in top] == [(4.0, 5), (4.0, 10), (3.0, 4)]
    tail = windows.history_tail(df, ["site"], D(2024, 1, 1, 6), 3).orderBy("rank").collect()
    assert [r.datetime.hour for r in tail] == [5, 4, 3]


def test_horizon_is_seven_whole_gas_days(spark):
    sites = spark.createDataFrame([("A",), ("B",)], "site string")
    grid = features.horizon_grid(sites, D(2024, 1, 2, 8, 59), 168)
    rows = grid.filter(F.col("site") == "A").orderBy("datetime").collect()
    assert rows[0].datetime == D(2024, 1, 1, 10) and len(rows) == 168
    assert grid.groupBy("site", "gas_day").count().filter(F.col("count") != 24).count() == 0


def test_missing_keys_are_distinct_and_null_keys_never_match(spark):
    left = spark.createDataFrame([("S", 1), ("S", 1), ("S", 2), (None, 3)], "site string, d int")
    right = spark.createDataFrame([("S", 2), (None, 3)], "site string, d int")
    got = [(r.site, r.d) for r in quality.missing_keys(left, right, ["site", "d"]).collect()]
    assert len(got) == 2 and set(got) == {(None, 3), ("S", 1)}


def test_broadcast_only_under_the_row_bound(spark):
    from burnbook.operators.joins import broadcast_if_small

    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small, max_rows=10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(small, max_rows=9)._jdf.queryExecution().logical()).lower()
