"""Runnable jobs: each takes a session and the folder of landed input tables.

These are the entry points a scheduler calls. Each returns a lazy DataFrame (jobs whose purpose
is to write something write it first and return what they read back). Optional parameters
default to the whole data: every job runs over whole tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnbook import config
from burnbook.functions.expressions import calendar_columns, gas_day, heat_rate, hour_end_label, with_calendar
from burnbook.operators import quality, splits, windows
from burnbook.plans import accounting, availability, burn, features, forecast, generation, history, history_store, lookahead, market, models, operations, trends
from burnbook.session import configure, materialize, shared_folder
from burnbook.sources import snapshots
from burnbook.sources.warehouse import Sources, as_timestamp, between_dates, between_stamps, input_signature
from burnbook.streaming import burn_ledger


def _src(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return Sources(spark, source_dir)


def _lines(src: Sources, start=None, end=None) -> DataFrame:
    return burn.burn_quantity_lines(src.gas_trades, src.trade_positions, src.position_quantities,
                                    src.area_sites, start, end)


# Burn -----------------------------------------------------------------------------------------

def burn_quantity_lines(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The trade quantity lines that count as burn, with area, site and gas day (audit trail)."""
    return _lines(_src(spark, source_dir), start, end)


def daily_site_burn(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Gas burned per site and gas day."""
    return burn.daily_site_burn(_lines(_src(spark, source_dir), start, end))


def daily_area_burn(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Gas burned per trading area and gas day, before areas are mapped to sites."""
    return burn.daily_area_burn(_lines(_src(spark, source_dir), start, end))


def area_site_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site and exclusion of every traded market area."""
    src = _src(spark, source_dir)
    return burn.area_site_assignment(src.trade_positions, src.area_sites)


def burn_booking_reconciliation(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Booked quantity per gas day, counted as burn or left out and why.

    The left-out quantity rows are written to ``path`` for review, by default below the shared folder.
    """
    src = _src(spark, source_dir)
    rows = accounting.quantity_outcomes(src.gas_trades, src.trade_positions, src.position_quantities, src.area_sites)
    target = path or f"{shared_folder(spark).rstrip('/')}/burnbook/left_out_quantities/{_digest(source_dir)}"
    rows.where("outcome <> 'burn'").write.mode("overwrite").parquet(target)
    return accounting.booking_reconciliation(rows)


def monthly_burn_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end gas close per site: booked burn, an estimate for unbooked days, and generation."""
    return accounting.monthly_burn_close(daily_site_burn(spark, source_dir), spike_repaired_generation(spark, source_dir))


def repaired_burn_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly burn spread over spike-repaired generation, and what the spikes would have moved."""
    return accounting.repaired_burn_allocation(
        daily_site_burn(spark, source_dir), spike_repaired_generation(spark, source_dir))


def daily_operations_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-day report per site: generation, peak, running hours, burn, availability and temperature."""
    payloads = _src(spark, source_dir).market_payloads
    return operations.daily_operations_report(
        repaired_burn_allocation(spark, source_dir), site_availability_hourly(spark, source_dir),
        history.latest_forecast(payloads), history.latest_actual(payloads))


def live_burn_ledger(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Burn per site and gas day from bookings that arrive as a stream, late corrections apart.

    Takes up the files that landed since the last run. The ledger and the stream's progress are kept in
    ``path``, by default below the shared folder.
    """
    src = _src(spark, source_dir)
    target = path or f"{shared_folder(spark).rstrip('/')}/burnbook/burn_ledger/{_digest(source_dir)}"
    arriving = spark.readStream.schema(src.position_quantities.schema).parquet(f"{source_dir}/position_quantities.parquet*")
    burn_ledger.keep_ledger(src.gas_trades, src.trade_positions, arriving, src.area_sites,
                            f"{target}/versions", f"{target}/progress").awaitTermination()
    return burn_ledger.read_ledger(spark, f"{target}/versions")


def latest_burn_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Burn rows of the latest gas day booked."""
    return burn.latest_snapshot(daily_site_burn(spark, source_dir), "gas_day")


# Generation -----------------------------------------------------------------------------------

def _units(spark, source_dir, start=None, end=None) -> DataFrame:
    src = _src(spark, source_dir)
    return generation.unit_generation_hourly(src.loadshape_profile, src.series_rules, start, end)


def _site_hours(spark, source_dir, start=None, end=None) -> DataFrame:
    src = _src(spark, source_dir)
    return generation.summed_site_hours(src.loadshape_profile, src.series_rules, start, end)


def series_site_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site of every meter series under the ordered substring rules."""
    src = _src(spark, source_dir)
    return generation.series_site_assignment(src.loadshape_profile, src.series_rules)


def subhourly_rollup(spark: SparkSession, source_dir: str, start=None, end=None,
                     suffix: str = config.SUBHOURLY_SUFFIX) -> DataFrame:
    """Sub-hourly meter rows summed to one daily row per series."""
    return generation.subhourly_rollup(_src(spark, source_dir).loadshape_profile, start, end, suffix)


def unit_generation_hourly(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Meter rows reshaped to one row per series and hour-ending stamp."""
    return _units(spark, source_dir, start, end)


def site_generation_hourly(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Net generation per site and hour-ending stamp."""
    return _site_hours(spark, source_dir, start, end)


def site_generation_daily(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Net generation per site and gas day."""
    return generation.site_generation_daily(_units(spark, source_dir, start, end))


def spike_repaired_generation(spark: SparkSession, source_dir: str, start=None, end=None,
                              limit: float = config.SPIKE_LIMIT_MW) -> DataFrame:
    """Unit-hour generation with spikes removed and gaps filled by the last good reading."""
    return generation.spike_repaired_generation(_units(spark, source_dir, start, end), limit)


def spike_repair_summary(spark: SparkSession, source_dir: str, start=None, end=None,
                         limit: float = config.SPIKE_LIMIT_MW) -> DataFrame:
    """Per meter series, readings removed as spikes, gaps filled and readings still missing."""
    return generation.spike_repair_summary(spike_repaired_generation(spark, source_dir, start, end, limit), limit)


# Availability ---------------------------------------------------------------------------------

def unit_availability_hourly(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Declared hourly availability per unit from the monthly sheets."""
    src = _src(spark, source_dir)
    return availability.unit_availability_hourly(src.availability_cells, src.series_rules, start, end)


def site_availability_hourly(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Declared availability per site and hour."""
    src = _src(spark, source_dir)
    return availability.site_availability_hourly(src.availability_cells, src.series_rules, start, end)


def availability_header_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every availability sheet header, normalized and classified, to expose drift."""
    return availability.availability_header_catalog(_src(spark, source_dir).availability_cells)


def unit_site_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site of every availability unit column, by leading site code."""
    src = _src(spark, source_dir)
    return availability.unit_site_assignment(src.availability_cells, src.series_rules)


def bad_availability_stamps(spark: SparkSession, source_dir: str, after: str = config.FAR_FUTURE) -> DataFrame:
    """Availability files with unreadable or far-future stamps."""
    return availability.bad_availability_stamps(_src(spark, source_dir).availability_cells, after)


def newest_availability_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current week-ahead availability file of each site folder."""
    return availability.newest_availability_drops(_src(spark, source_dir).availability_cells)


def future_site_availability(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Week-ahead availability per site and hour from the newest drops."""
    src = _src(spark, source_dir)
    return availability.future_site_availability(src.availability_cells, src.series_rules, start, end)


def unit_outage_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past and coming outages per generating unit, from declared availability."""
    src = _src(spark, source_dir)
    return availability.unit_outage_periods(
        availability.unit_availability_hourly(src.availability_cells, src.series_rules),
        availability.future_unit_availability(src.availability_cells, src.series_rules))


# Feeds ----------------------------------------------------------------------------------------

def market_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed feed payloads flattened to one row per record and series key."""
    return market.market_feed_records(_src(spark, source_dir).market_payloads)


def market_forecast_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast payloads as eight hourly measures per record."""
    return market.market_forecast_hourly(_src(spark, source_dir).market_payloads)


def market_actual_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual payloads as six hourly measures per record."""
    return market.market_actual_hourly(_src(spark, source_dir).market_payloads)


def feed_hourly_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which record supplies each feed hour after repeats are resolved."""
    return market.feed_hourly_latest(_src(spark, source_dir).market_payloads)


def duplicate_feed_hours(spark: SparkSession, source_dir: str, surplus_only: bool = False) -> DataFrame:
    """Every copy of a repeated feed hour."""
    return market.duplicate_feed_hours(_src(spark, source_dir).market_payloads, surplus_only)


def feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series keys seen per feed and month."""
    return market.feed_schema_drift(_src(spark, source_dir).market_payloads)



def feed_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean absolute and signed error of each forecast measure against its actual.

    For load and net load the feed's actuals are themselves forecasts, made at bid close, so these two
    measure the distance to the market's last forecast.
    """
    src = _src(spark, source_dir)
    return trends.feed_forecast_error(history.latest_forecast(src.market_payloads),
                                      history.latest_actual(src.market_payloads))


def availability_drop_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and hour, how each week-ahead drop file revised the drop before it."""
    src = _src(spark, source_dir)
    return trends.availability_drop_changes(src.availability_cells, src.series_rules)

# History --------------------------------------------------------------------------------------

def history_frame(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The history rows of a date range, from the stored table, which is first brought up to date.

    While the input files stay the same this reads the stored months alone.
    """
    configure(spark)
    rows = history_store.current_history(spark, source_dir, history_store_path(spark, source_dir))
    return between_stamps(rows, "datetime", *history.stamp_range(start, end))


def hourly_burn_allocation(spark: SparkSession, source_dir: str, start=None, end=None,
                           on_zero: str = "null") -> DataFrame:
    """Each site's daily burn spread over its hours in proportion to generation."""
    rows = history.allocated_site_hours(_src(spark, source_dir), start, end, on_zero)
    return rows.select("site", "datetime", "gas_day", "hourly_site_gen_mw", "daily_gas_burn_MMBtu",
                       "hourly_gas_burn_MMBtu")


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def history_store_path(spark: SparkSession, source_dir: str) -> str:
    """Where all versions of one input folder's history are kept: below the cluster's shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/burnbook/history/{_digest(source_dir)}"


def history_table_path(spark: SparkSession, source_dir: str) -> str:
    """Where the history of one input folder is kept: below the cluster's shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/burnbook/site_history_hourly/{_digest(source_dir)}"


def site_history_hourly(spark: SparkSession, source_dir: str, start=None, end=None,
                        path: str | None = None) -> DataFrame:
    """Flagship: the hourly history table, written partitioned by year and month.

    Without a range or path this is the stored table that all other jobs read: only months whose inputs
    changed are written again. With a range, a table of its own is kept, and re-running a range replaces
    exactly that range's rows. The returned rows are read back from the written table.
    """
    if start is None and end is None and path is None:
        return history_frame(spark, source_dir)
    src = _src(spark, source_dir)
    target = path or history_table_path(spark, source_dir)
    rows = history.site_history_hourly(src, start, end)
    history.write_history(spark, rows, target, start, end)
    out = history.read_history(spark, target)
    if start is not None or end is not None:
        out = between_dates(history.shift_to_meter_day(out), "_meter_day", start, end).drop("_meter_day")
    return out


def history_changes(spark: SparkSession, source_dir: str, earlier: int | None = None, later: int | None = None) -> DataFrame:
    """Site gas days added, removed or restated between two stored versions, by default the last two."""
    root = history_store_path(spark, source_dir)
    known = history_store.versions(spark, root)
    return history_store.compare_versions(spark, root, earlier or known[max(-2, -len(known))], later or known[-1])


# Audits over generation and history -----------------------------------------------------------

def generation_days_missing_burn(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Site gas days with metered generation but no booked burn."""
    src = _src(spark, source_dir)
    hours = _site_hours(spark, source_dir, start, end)
    booked = burn.daily_site_burn(_lines(src, history.burn_range_start(start), end)).select("site", "gas_day")
    return (hours.groupBy("site", "gas_day")
            .agg(F.count("*").alias("hours"), F.coalesce(F.sum("hourly_site_gen_mw"), F.lit(0.0)).alias("gen_mw"))
            .join(booked, ["site", "gas_day"], "left_anti"))


def history_join_coverage(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per site, how many history rows found a match in each joined source."""
    rows = history.site_history_hourly(_src(spark, source_dir), start, end, match_flags=True)
    rows = rows.withColumn("_burn_matched", F.col("daily_gas_burn_MMBtu").isNotNull())
    return quality.join_coverage(rows, ["site"], {
        "burn": "_burn_matched", "availability": history.MATCH_FLAGS[0],
        "forecast": history.MATCH_FLAGS[1], "actual": history.MATCH_FLAGS[2]})


def generation_conservation(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per site, total generation at each stage from meter rows to history."""
    units = _units(spark, source_dir, start, end)
    hist = history_frame(spark, source_dir, start, end)
    out = quality.reconcile_totals([
        ("unit_hourly", units, "hourly_mw"),
        ("site_hourly", generation.site_generation_hourly(units), "hourly_site_gen_mw"),
        ("site_daily", generation.site_generation_daily(units), "daily_site_gen_mw"),
        ("history", hist, "hourly_site_gen_mw"),
    ], ["site"])
    return (out.join(hist.select("site").distinct(), "site", "left_semi")
            .select("site", "stage_no", "stage", "total_mw", "diff"))


def generation_over_availability(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Site-hours where metered generation exceeds declared availability."""
    rows = quality.over_limit(history_frame(spark, source_dir, start, end), "hourly_site_gen_mw",
                              "availability_mw", "excess_mw")
    return rows.select("site", "datetime", "hourly_site_gen_mw", "availability_mw", "excess_mw")


def generation_over_capacity(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Site-hours where metered generation exceeds the site's generation limit."""
    src = _src(spark, source_dir)
    limits = src.site_limits.groupBy("site").agg(F.min("capacity_mw").alias("capacity_mw"))
    hours = _site_hours(spark, source_dir, start, end).join(limits, "site")
    return (quality.over_limit(hours, "hourly_site_gen_mw", "capacity_mw")
            .select("site", "datetime", "hourly_site_gen_mw", "capacity_mw"))


def zero_denominator_counts(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per site, history rows whose ratios would divide by zero."""
    return quality.zero_denominators(history_frame(spark, source_dir, start, end))


def history_column_profile(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Row count, missing values per column and time span of the history table."""
    return quality.profile_columns(history_frame(spark, source_dir, start, end), history.HISTORY_COLUMNS)


def incomplete_gas_days(spark: SparkSession, source_dir: str, start=None, end=None, expected: int = 24) -> DataFrame:
    """Site gas days that do not have exactly 24 hourly rows."""
    hours = _site_hours(spark, source_dir, start, end)
    return quality.incomplete_days(hours, ("site", "gas_day"), expected)


def heat_rate_band_outliers(spark: SparkSession, source_dir: str, start=None, end=None,
                            lo: float = config.HEAT_RATE_BAND[0], hi: float = config.HEAT_RATE_BAND[1],
                            min_gen: float = -1.0) -> DataFrame:
    """Site-hours whose heat rate lies outside the plausible band."""
    rows = quality.heat_rate_band(history_frame(spark, source_dir, start, end), lo, hi, min_gen, invert=True)
    return rows.select("site", "datetime", "hourly_gas_burn_MMBtu", "hourly_site_gen_mw", "daily_site_gen_mw",
                       "gas_per_mw")


def daily_heat_rate(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Daily burn per unit of daily generation for every site gas day with generation."""
    src = _src(spark, source_dir)
    days = generation.site_generation_daily(_units(spark, source_dir, start, end))
    booked = burn.daily_site_burn(_lines(src, history.burn_range_start(start), end))
    return (days.join(booked, ["site", "gas_day"], "left")
            .select("site", "gas_day", "daily_gas_burn_MMBtu", "daily_site_gen_mw",
                    heat_rate("daily_gas_burn_MMBtu", "daily_site_gen_mw").alias("gas_per_mw")))



def site_heat_rate_trend(spark: SparkSession, source_dir: str, start=None, end=None,
                         days: int = trends.TREND_DAYS) -> DataFrame:
    """Rolling heat rate per site over the last ``days`` gas days, flagged against the band."""
    return trends.heat_rate_trend(
        daily_heat_rate(spark, source_dir, start, end).drop("gas_per_mw"), days)

def utilization_profile(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Mean utilization per site and hour of day."""
    return features.utilization_profile(history_frame(spark, source_dir, start, end))


def heat_rate_profile(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Median hourly heat rate per site and hour of day."""
    return features.heat_rate_profile(history_frame(spark, source_dir, start, end))


def burn_statistics_by_site(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Descriptive statistics of hourly burn per site."""
    return quality.describe_by(history_frame(spark, source_dir, start, end), ["site"], config.LABEL)


def history_rows_per_site(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Number of history rows per site, and how many carry a burn."""
    return (history_frame(spark, source_dir, start, end).groupBy("site")
            .agg(F.count("*").alias("rows"), F.count(config.LABEL).alias("burn_rows")))


def top_burn_hours(spark: SparkSession, source_dir: str, k: int = 10, start=None, end=None) -> DataFrame:
    """The k hours of highest burn per site (ties: the earlier hour first)."""
    rows = history_frame(spark, source_dir, start, end).filter(F.col(config.LABEL).isNotNull())
    ranked = windows.top_k(rows, ["site"], [F.desc(config.LABEL), F.asc("datetime")], k)
    return ranked.select("site", "rank", "datetime", config.LABEL)


def site_daily_burn_vs_allocated(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per site gas day, booked burn against the sum of its allocated hourly burn."""
    rows = history.allocated_site_hours(_src(spark, source_dir), start, end, "null")
    out = (rows.groupBy("site", "gas_day")
           .agg(F.max("daily_gas_burn_MMBtu").alias("booked"), F.sum("hourly_gas_burn_MMBtu").alias("allocated")))
    off = F.abs(F.col("allocated") - F.col("booked")) > F.lit(1e-6) * F.abs(F.col("booked"))
    return out.withColumn("mismatch", F.col("booked").isNotNull() & (F.col("allocated").isNull() | off))


# Features -------------------------------------------------------------------------------------

def hourly_burn_lags(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Hourly burn with its 1- and 24-row lags and trailing 24-row mean per site."""
    rows = features.burn_lags(history_frame(spark, source_dir, start, end))
    return rows.select("site", "datetime", config.LABEL, *features.LAG_COLUMNS)


def training_frame(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return features.training_table(history_frame(spark, source_dir, start, end))


def training_table(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Model rows: history with ratios, drivers, burn lags and imputed availability."""
    return training_frame(spark, source_dir, start, end)


def median_imputed_availability(spark: SparkSession, source_dir: str, train_before=None,
                                start=None, end=None) -> DataFrame:
    """History availability with gaps filled by the site's median (of training rows if given)."""
    rows = history_frame(spark, source_dir, start, end)
    train = None if train_before is None else F.col("datetime") < F.lit(as_timestamp(train_before)).cast("timestamp_ntz")
    return (windows.impute_group_median(rows, ["site"], "availability_mw", flag="imputed", train=train)
            .select("site", "datetime", "availability_mw", "imputed"))


def metered_span(spark: SparkSession, source_dir: str):
    """First and last hour-ending stamp of the meter rows: one small aggregate."""
    row = _src(spark, source_dir).loadshape_profile.agg(F.min("begtime"), F.max("begtime")).first()
    first, last = row[0], row[1]
    return (first + dt.timedelta(hours=1) if first else None, last + dt.timedelta(days=1) if last else None)


def default_as_of(spark: SparkSession, source_dir: str) -> dt.datetime:
    """Forecasts start by default from the end of metered history."""
    return metered_span(spark, source_dir)[1]


def history_tail(spark: SparkSession, source_dir: str, before=None, n: int = config.HISTORY_TAIL_ROWS) -> DataFrame:
    """The last n history rows per site before the forecast start."""
    cut = as_timestamp(before) or features.horizon_start(default_as_of(spark, source_dir))
    rows = windows.history_tail(history_frame(spark, source_dir), ["site"], cut, n)
    return rows.select("site", "rank", "datetime", config.LABEL, "availability_mw")


def _sites(spark, source_dir) -> DataFrame:
    return _sites_of(_src(spark, source_dir))


def forecast_horizon_grid(spark: SparkSession, source_dir: str, as_of=None,
                          hours: int = config.HORIZON_HOURS) -> DataFrame:
    """Every site times every hour of the week ahead of a forecast instant."""
    when = as_timestamp(as_of) or default_as_of(spark, source_dir)
    return features.horizon_grid(_sites(spark, source_dir), when, hours)


def horizon_availability_filled(spark: SparkSession, source_dir: str, as_of=None,
                                hours: int = config.HORIZON_HOURS) -> DataFrame:
    """Week-ahead availability on the full grid, gaps filled forward then backward."""
    grid = forecast_horizon_grid(spark, source_dir, as_of, hours)
    return features.horizon_availability(grid, future_site_availability(spark, source_dir))


def forecast_inputs_hourly(spark: SparkSession, source_dir: str, start=None, end=None,
                           features_list=()) -> DataFrame:
    """Future site-hours from the newest drops joined to the market forecast and calendar."""
    src = _src(spark, source_dir)
    future = availability.future_site_availability(src.availability_cells, src.series_rules, start, end)
    # One row per hour of the feed: bounded by the calendar, not by sites.
    fc = F.broadcast(history.latest_forecast(src.market_payloads))
    rows = future.join(fc, "datetime", "left")
    rows = rows.withColumns(calendar_columns("datetime")).withColumns(
        {"gas_day": gas_day("datetime"), "hour_end": hour_end_label("datetime")})
    cols = ["datetime", "site", "availability_mw", *market.FORECAST_MEASURES, "hour", "day_of_week", "day",
            "month", "year", "gas_day", "hour_end"]
    if features_list:
        cols = ["datetime", "site", *[c for c in features_list if c not in ("datetime", "site")]]
    return rows.select(*cols)


def future_frame(spark: SparkSession, source_dir: str, as_of=None, hours: int = config.HORIZON_HOURS,
                 hist: DataFrame | None = None) -> DataFrame:
    """Complete week-ahead grid of model inputs per site."""
    src = _src(spark, source_dir)
    grid = forecast_horizon_grid(spark, source_dir, as_of, hours)
    avail = features.horizon_availability(grid, future_site_availability(spark, source_dir))
    return features.future_frame(grid, avail, hist if hist is not None else history_frame(spark, source_dir),
                                 F.broadcast(history.latest_forecast(src.market_payloads)),
                                 F.broadcast(history.latest_actual(src.market_payloads)))


def dense_site_hour_grid(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Every observed gas day times every site times 24 hours, with history burn."""
    hist = history_frame(spark, source_dir, start, end)
    first, last = hist.agg(F.min("gas_day"), F.max("gas_day")).first()
    if first is None:
        return hist.select("site", "gas_day", "datetime", config.LABEL, "hourly_site_gen_mw").limit(0)
    return features.dense_grid(hist, first, last).select("site", "gas_day", "datetime", config.LABEL,
                                                         "hourly_site_gen_mw")


# Splits ---------------------------------------------------------------------------------------

def default_windows(spark: SparkSession, source_dir: str):
    """Train, validation and holdout windows covering the metered span 70 / 15 / 15."""
    first, last = metered_span(spark, source_dir)
    span = last - first
    a = first + span * 0.70
    b = first + span * 0.85
    a, b = (t.replace(minute=0, second=0, microsecond=0) for t in (a, b))
    return (("train", first, a), ("validation", a, b), ("holdout", b, last + dt.timedelta(hours=1)))


def fraction_split(spark: SparkSession, source_dir: str, train: float = 0.8) -> DataFrame:
    """Per-site train and test split of model rows in time order."""
    return splits.split_by_fraction(training_frame(spark, source_dir), ["site"], train).select("site", "datetime", "split")


def date_window_split(spark: SparkSession, source_dir: str, windows_=None) -> DataFrame:
    """Model rows labelled by train, validation and holdout date windows."""
    wins = windows_ or default_windows(spark, source_dir)
    return splits.split_by_dates(training_frame(spark, source_dir), wins).select("site", "datetime", "split")


def trailing_holdout_split(spark: SparkSession, source_dir: str, days: int = 365) -> DataFrame:
    """Model rows split by a trailing holdout of the last N days of the whole table."""
    rows = training_frame(spark, source_dir)
    latest = rows.agg(F.max("datetime")).first()[0]
    if latest is None:
        return rows.select("site", "datetime", F.lit(None).cast("string").alias("split"))
    return splits.split_trailing(rows, latest - dt.timedelta(days=days)).select("site", "datetime", "split")


def rolling_folds(spark: SparkSession, source_dir: str, windows_=None, k: int = 3, step_days: int = 7) -> DataFrame:
    """Repeated date-window splits, each fold moving every window back a week."""
    wins = windows_ or default_windows(spark, source_dir)
    return (splits.rolling_folds(training_frame(spark, source_dir), wins, k, step_days)
            .select("fold", "site", "datetime", "split"))


# Snapshots ------------------------------------------------------------------------------------

def history_snapshot_export(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Saves history as a headed CSV snapshot, overwriting, and reloads it with its schema."""
    target = path or f"{shared_folder(spark).rstrip('/')}/burnbook/history_snapshot/{_digest(source_dir)}"
    rows = history_frame(spark, source_dir)
    snapshots.write_snapshot(rows, target)
    return snapshots.read_snapshot(spark, target, rows.schema)


# Models and forecasts -------------------------------------------------------------------------

AUTOREGRESSIVE = models.BoostSpec(config.AUTOREGRESSIVE_FEATURES)
DIRECT = models.BoostSpec(config.DIRECT_FEATURES)


def _model_folder(spark, source_dir, spec: models.BoostSpec, purpose: str) -> str:
    key = spec.digest(purpose, input_signature(spark, source_dir))
    return f"{shared_folder(spark).rstrip('/')}/burnbook/models/{key}"


def _parse_trees(trees):
    return config.GBT_TREES if trees is None else int(trees)


def week_ahead_models(spark: SparkSession, source_dir: str, trees=None) -> models.ModelSet:
    """Autoregressive site models fitted on the whole training table."""
    spec = models.BoostSpec(config.AUTOREGRESSIVE_FEATURES, trees=_parse_trees(trees))
    return models.fit_models(spark, training_frame(spark, source_dir), spec,
                                  _model_folder(spark, source_dir, spec, "training_table"))


def site_models_fit(spark: SparkSession, source_dir: str, trees=None) -> DataFrame:
    """Fits one boosted-tree burn model per site and returns the stored model table."""
    return week_ahead_models(spark, source_dir, trees).nodes


def top_drivers(spark: SparkSession, source_dir: str, k: int = 10, trees=None) -> DataFrame:
    """The ten most important model features per site."""
    return models.top_drivers(week_ahead_models(spark, source_dir, trees), k)


def model_error_by_site(spark: SparkSession, source_dir: str, train: float = 0.8, trees=None) -> DataFrame:
    """Mean absolute error of each site's model on its test rows and on all rows."""
    spec = models.BoostSpec(config.AUTOREGRESSIVE_FEATURES, trees=_parse_trees(trees))
    rows = splits.split_by_fraction(training_frame(spark, source_dir), ["site"], train)
    rows = _without_imputed(rows)
    fitted = models.fit_models(spark, rows.filter(F.col("split") == "train"), spec,
                                    _model_folder(spark, source_dir, spec, f"fraction_split_own_medians:{train}"))
    scored = models.score(rows, fitted, ["datetime", "split", config.LABEL])
    return models.mae_by_site(scored, config.LABEL)


def _without_imputed(rows: DataFrame) -> DataFrame:
    """Imputed availability holds a median over all rows; a fit fills it anew from its train rows."""
    return rows.withColumn("availability_mw", F.when(~F.col("availability_imputed"), F.col("availability_mw")))


BACKTEST_DAYS = {"validation": 7, "holdout": 6}


def backtest_windows(end: dt.datetime) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """Half-open windows up to ``end``: two years to train, then a week to validate and six days held out."""
    holdout = end - dt.timedelta(days=BACKTEST_DAYS["holdout"])
    validation = holdout - dt.timedelta(days=BACKTEST_DAYS["validation"])
    leap_day = (validation.month, validation.day) == (2, 29)
    train = validation.replace(year=validation.year - 2, day=28 if leap_day else validation.day)
    return [("train", train, validation), ("validation", validation, holdout), ("holdout", holdout, end)]


def rolling_model_backtest(spark: SparkSession, source_dir: str, folds: int = 3, trees=None) -> DataFrame:
    """Error of each site's burn model on the weeks after its training rows, week by week further back.

    Each fold has model fits of its own, kept by fold and site: a stopped backtest goes on with the
    models it hasn't finished. ``baseline_mae`` is the error of the training rows' mean burn.
    """
    latest = history_frame(spark, source_dir).agg(F.max("datetime")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "fold int, site string, split string, train_rows long, rows long, mae double, baseline_mae double")
    end = latest + dt.timedelta(hours=1)
    spec = models.BoostSpec(config.AUTOREGRESSIVE_FEATURES, trees=_parse_trees(trees))
    rows = materialize(splits.rolling_folds(_without_imputed(training_frame(spark, source_dir)), backtest_windows(end), folds))
    return models.backtest(rows, spec, folds, lambda fold: _model_folder(spark, source_dir, spec, f"rolling:{end.isoformat()}:{fold}"))


def pooled_burn_model(spark: SparkSession, source_dir: str, train: float = 0.8, trees=None) -> DataFrame:
    """Error per site of one model for all sites, beside that of a model for each site.

    Both learn from burn spread over spike-repaired generation. The pooled model is stored.
    """
    spec = models.BoostSpec(config.AUTOREGRESSIVE_FEATURES, trees=_parse_trees(trees))
    repaired = repaired_burn_allocation(spark, source_dir).select("site", "datetime", "repaired_gen_mw", "repaired_burn_MMBtu")
    hist = history_frame(spark, source_dir)
    hist = hist.join(repaired, ["site", "datetime"], "left").withColumns(
        {"hourly_site_gen_mw": F.col("repaired_gen_mw"), config.LABEL: F.col("repaired_burn_MMBtu")}).select(*hist.columns)
    rows = materialize(_without_imputed(splits.split_by_fraction(features.training_table(hist), ["site"], train)))
    return models.pooled_comparison(rows, spec, _model_folder(spark, source_dir, spec, f"pooled:{train}"))


def default_cut(spark: SparkSession, source_dir: str) -> dt.datetime:
    """Direct forecasts train on history before the last seven days of metered data by default."""
    return metered_span(spark, source_dir)[1] - dt.timedelta(days=7)


def direct_forecast_frame(spark: SparkSession, source_dir: str, cut=None, trees=None) -> DataFrame:
    """Lag-free forecast rows (not written): history after the cut and every future input hour."""
    when = as_timestamp(cut) or default_cut(spark, source_dir)
    spec = models.BoostSpec(config.DIRECT_FEATURES, trees=_parse_trees(trees))
    hist = history_frame(spark, source_dir).withColumn(config.LABEL, F.coalesce(config.LABEL, F.lit(0.0)))
    bound = F.lit(when).cast("timestamp_ntz")
    fitted = models.fit_models(spark, hist.filter(F.col("datetime") < bound), spec,
                                    _model_folder(spark, source_dir, spec, f"direct:{when.isoformat()}"))
    past = hist.filter(F.col("datetime") >= bound).withColumn("actual_gas_burn", F.col(config.LABEL))
    ahead = (forecast_inputs_hourly(spark, source_dir)
             .join(past.select("site", "datetime"), ["site", "datetime"], "left_anti")
             .withColumn("actual_gas_burn", F.lit(None).cast("double")))
    cols = ["site", "datetime", "gas_day", "actual_gas_burn", *config.DIRECT_FEATURES]
    rows = past.select(*cols).unionByName(ahead.select(*cols))
    return forecast.direct_frame(models.score(rows, fitted, ["datetime", "gas_day", "actual_gas_burn"]))


DIRECT_SCHEMA = "datetime timestamp_ntz, HE string, gas_day date, site string, predicted_gas_burn double, actual_gas_burn double"


def direct_forecast(spark: SparkSession, source_dir: str, cut=None, trees=None, path: str | None = None) -> DataFrame:
    """Lag-free burn forecast per site, written as one output per site and read back."""
    target = path or f"{shared_folder(spark).rstrip('/')}/burnbook/direct_forecast/{_digest(source_dir)}"
    forecast.write_by_site(direct_forecast_frame(spark, source_dir, cut, trees), target)
    schema = T.StructType.fromDDL(DIRECT_SCHEMA)
    return forecast.read_by_site(spark, target, schema)


def actual_driver_forecast(spark: SparkSession, source_dir: str, days: int = 7, trees=None) -> DataFrame:
    """Burn forecast per site from models trained on actual weather.

    History up to ``days`` before its end trains the models; later history and the future input hours
    are scored with forecast weather in place of the actual.
    """
    cut = metered_span(spark, source_dir)[1] - dt.timedelta(days=days)
    spec = models.BoostSpec(config.ACTUAL_DRIVER_FEATURES, trees=_parse_trees(trees))
    hist = history_frame(spark, source_dir).withColumn(config.LABEL, F.coalesce(config.LABEL, F.lit(0.0)))
    bound = F.lit(cut).cast("timestamp_ntz")
    fitted = models.fit_models(spark, hist.where(F.col("datetime") <= bound), spec,
                                    _model_folder(spark, source_dir, spec, f"actual_drivers:{cut.isoformat()}"))
    past = hist.where(F.col("datetime") > bound).withColumn("actual_gas_burn", F.col(config.LABEL))
    ahead = (forecast_inputs_hourly(spark, source_dir).join(hist.select("site", "datetime"), ["site", "datetime"], "left_anti")
             .withColumn("actual_gas_burn", F.lit(None).cast("double")))
    cols = ["site", "datetime", "actual_gas_burn", "wind_speed_forecast", "temperature_forecast"]
    rows = past.select(*cols).unionByName(ahead.select(*cols)).withColumnsRenamed(
        {"wind_speed_forecast": "wind_speed_actual", "temperature_forecast": "temperature_actual"})
    scored = models.score(with_calendar(rows, "datetime"), fitted, ["datetime", "gas_day", "actual_gas_burn"])
    return scored.select("site", "datetime", "gas_day", F.col("prediction").alias("predicted_gas_burn"), "actual_gas_burn")


def direct_forecast_daily(spark: SparkSession, source_dir: str, cut=None, trees=None) -> DataFrame:
    """Direct forecast and actual burn totalled per site and gas day."""
    return (direct_forecast_frame(spark, source_dir, cut, trees).groupBy("site", "gas_day")
            .agg(F.sum("predicted_gas_burn").alias("predicted"), F.sum("actual_gas_burn").alias("actual")))


def _recursive_week(spark: SparkSession, src: Sources, hist: DataFrame, fitted: models.ModelSet, when: dt.datetime,
                    hours: int, avail: DataFrame, actual_feed: DataFrame) -> DataFrame:
    """The recursion from ``when`` over ``hours``: seed rows, the input grid and the constraints.

    ``hist`` is the history known at the start, ``avail`` the declared availability per site and
    hour, ``actual_feed`` the actual drivers known at the start.
    """
    start = features.horizon_start(when)
    seed = (windows.history_tail(hist, ["site"], start, config.HISTORY_TAIL_ROWS)
            .select("site", "datetime", F.col(config.LABEL).alias("burn")))
    limits = src.site_limits.groupBy("site").agg(F.min("capacity_mw").alias("capacity_mw"))
    rates = features.heat_rate_profile(hist)
    grid = features.horizon_grid(_sites_of(src), when, hours)
    filled = features.horizon_availability(grid, avail)
    frame = (features.future_frame(grid, filled, hist, F.broadcast(history.latest_forecast(src.market_payloads)),
                                   F.broadcast(actual_feed))
             .join(fitted.medians.select("site"), "site", "left_semi")
             .join(limits, "site", "left")
             .join(rates, ["site", "hour"], "left")
             .withColumn("gas_per_mw", forecast.positive_heat_rate()))
    out = forecast.recursive_forecast(seed, frame, fitted)
    return out.select("datetime", gas_day("datetime").alias("gas_day"), "site", "predicted_gas_burn", "gas_per_mw",
                      heat_rate("predicted_gas_burn", "gas_per_mw").alias("implied_mw"))


def _sites_of(src: Sources) -> DataFrame:
    return generation.series_site_assignment(src.loadshape_profile, src.series_rules).select("site").distinct()


def week_ahead_forecast_hourly(spark: SparkSession, source_dir: str, as_of=None, trees=None,
                               hours: int = config.HORIZON_HOURS) -> DataFrame:
    """Recursive 168-hour burn forecast per site under availability limits."""
    src = _src(spark, source_dir)
    when = as_timestamp(as_of) or default_as_of(spark, source_dir)
    fitted = week_ahead_models(spark, source_dir, trees)
    # History feeds the seed rows, the heat-rate profile and the future frame: computed once.
    hist = materialize(history_frame(spark, source_dir))
    return _recursive_week(spark, src, hist, fitted, when, hours,
                           availability.future_site_availability(src.availability_cells, src.series_rules),
                           history.latest_actual(src.market_payloads))


def default_backtest_as_of(spark: SparkSession, source_dir: str) -> dt.datetime:
    """A backtest starts a week before the end of metered history, so its week has actuals."""
    return default_as_of(spark, source_dir) - dt.timedelta(days=7)


def week_ahead_forecast_accuracy(spark: SparkSession, source_dir: str, as_of=None, trees=None,
                                 hours: int = config.HORIZON_HOURS) -> DataFrame:
    """Backtest: the week-ahead recursion run from a past instant, scored against allocated burn.

    Everything the forecast uses is cut at the horizon start: models are fitted on the training
    rows before it, seeds and profiles come from history before it, and the actual feed is read
    only before it (the forecast feed stands in for the drivers, as it would have). Availability
    is the declared availability of the monthly sheets for the horizon hours. Per site, one row
    for hours and one for gas days: ``periods`` compared (actual burn present), mean absolute
    error, mean signed error (predicted minus actual) and both totals over those periods.
    """
    src = _src(spark, source_dir)
    when = as_timestamp(as_of) or default_backtest_as_of(spark, source_dir)
    start = features.horizon_start(when)
    bound = F.lit(start).cast("timestamp_ntz")
    hist = materialize(history_frame(spark, source_dir))
    known = hist.filter(F.col("datetime") < bound)
    spec = models.BoostSpec(config.AUTOREGRESSIVE_FEATURES, trees=_parse_trees(trees))
    fitted = models.fit_models(spark, features.training_table(known), spec,
                                    _model_folder(spark, source_dir, spec, f"backtest:{start.isoformat()}"))
    actual_known = history.latest_actual(src.market_payloads).filter(F.col("datetime") < bound)
    declared = hist.select("site", "datetime", "availability_mw")
    predicted = _recursive_week(spark, src, known, fitted, when, hours, declared, actual_known)
    actual = hist.select("site", "datetime", F.col(config.LABEL).alias("actual_gas_burn"))
    hourly = (predicted.join(actual, ["site", "datetime"], "left")
              .filter(F.col("actual_gas_burn").isNotNull() & F.col("predicted_gas_burn").isNotNull()))
    daily = (hourly.groupBy("site", "gas_day")
             .agg(F.sum("predicted_gas_burn").alias("predicted_gas_burn"),
                  F.sum("actual_gas_burn").alias("actual_gas_burn")))

    def summary(rows: DataFrame, resolution: str) -> DataFrame:
        err = F.col("predicted_gas_burn") - F.col("actual_gas_burn")
        return rows.groupBy("site").agg(
            F.lit(resolution).alias("resolution"), F.count("*").alias("periods"), F.avg(F.abs(err)).alias("mae"),
            F.avg(err).alias("bias"), F.sum("actual_gas_burn").alias("actual_total"),
            F.sum("predicted_gas_burn").alias("predicted_total"))

    return summary(hourly, "hour").unionByName(summary(daily, "gas_day"))


def week_ahead_forecast_daily(spark: SparkSession, source_dir: str, as_of=None, trees=None) -> DataFrame:
    """Week-ahead predicted burn totalled per site and gas day."""
    return _daily_forecast(week_ahead_forecast_hourly(spark, source_dir, as_of, trees))


def _daily_forecast(hours: DataFrame) -> DataFrame:
    return (hours.groupBy("site", "gas_day")
            .agg(F.coalesce(F.sum("predicted_gas_burn"), F.lit(0.0)).alias("predicted_gas_burn")))


def week_ahead_burn_range(spark: SparkSession, source_dir: str, trees=None) -> DataFrame:
    """Week-ahead burn per site and gas day with the range it should fall in four times out of five.

    The same forecast is run from one to four weeks earlier, with only what was known then, and its
    errors against booked burn give the range. All past runs share models fitted before the first of them.
    """
    src = _src(spark, source_dir)
    hist = materialize(history_frame(spark, source_dir))
    first, latest = hist.agg(F.min("datetime"), F.max("datetime")).first()
    if latest is None:
        return spark.createDataFrame([], "site string, gas_day date, predicted_gas_burn double, low_MMBtu double, high_MMBtu double, past_days long")
    predicted = week_ahead_forecast_daily(spark, source_dir, latest, trees)
    past = predicted.limit(0)
    starts = lookahead.past_starts(features.horizon_start(latest), first)
    if starts:
        before = lambda rows, start: rows.where(F.col("datetime") < F.lit(start).cast("timestamp_ntz"))
        spec = models.BoostSpec(config.AUTOREGRESSIVE_FEATURES, trees=_parse_trees(trees))
        fitted = models.fit_models(spark, features.training_table(before(hist, starts[-1])), spec,
                                        _model_folder(spark, source_dir, spec, f"backtest:{starts[-1].isoformat()}"))
        declared = materialize(availability.site_availability_hourly(src.availability_cells, src.series_rules))
        actual = materialize(history.latest_actual(src.market_payloads))
        for start in starts:
            hours = _recursive_week(spark, src, before(hist, start), fitted, start, config.HORIZON_HOURS, declared, before(actual, start))
            past = past.unionByName(_daily_forecast(hours))
    return lookahead.burn_range(predicted, past, burn.daily_site_burn(_lines(src)))


def similar_gas_days(spark: SparkSession, source_dir: str, k: int = lookahead.SIMILAR_DAYS) -> DataFrame:
    """For each coming gas day, the past days most like it in load, wind and temperature, and each site's burn then."""
    src = _src(spark, source_dir)
    hist = history_frame(spark, source_dir)
    first, latest = hist.agg(F.min("gas_day"), F.max("datetime")).first()
    if latest is None:
        return spark.createDataFrame([], "site string, gas_day date, rank int, similar_day date, distance double, burn_MMBtu double, generation_mw double")
    grid = features.horizon_grid(_sites_of(src), latest).select("site", "gas_day").distinct()
    # The first gas day of history is cut off by the start of metering.
    start = features.horizon_start(latest).date()
    past = hist.select("gas_day").where((F.col("gas_day") > F.lit(first)) & (F.col("gas_day") < F.lit(start))).distinct()
    drivers = materialize(lookahead.hourly_drivers(history.latest_forecast(src.market_payloads), history.latest_actual(src.market_payloads)))
    ranked = materialize(lookahead.similar_days(drivers, grid.select("gas_day").distinct(), past, k))
    days = F.broadcast(ranked.select(F.col("similar_day").alias("gas_day")).distinct())
    burned = burn.daily_site_burn(_lines(src)).join(days, "gas_day", "left_semi").select(
        "site", F.col("gas_day").alias("similar_day"), F.col("daily_gas_burn_MMBtu").alias("burn_MMBtu"))
    generated = generation.site_generation_daily(_units(spark, source_dir)).join(days, "gas_day", "left_semi").select(
        "site", F.col("gas_day").alias("similar_day"), F.col("daily_site_gen_mw").alias("generation_mw"))
    return (grid.join(F.broadcast(ranked), "gas_day").join(burned, ["site", "similar_day"], "left")
            .join(generated, ["site", "similar_day"], "left")
            .select("site", "gas_day", "rank", "similar_day", "distance", "burn_MMBtu", "generation_mw"))


WEEK_AHEAD_FILE_SCHEMA = ("datetime timestamp_ntz, gas_day date, site string, predicted_gas_burn double, "
                          "gas_per_mw double, implied_mw double, report_time string")


def forecast_files_by_site(spark: SparkSession, source_dir: str, as_of=None, trees=None,
                           path: str | None = None) -> DataFrame:
    """Writes the week-ahead hourly forecast as one output per site, in time order."""
    target = path or f"{shared_folder(spark).rstrip('/')}/burnbook/week_ahead/{_digest(source_dir)}"
    rows = week_ahead_forecast_hourly(spark, source_dir, as_of, trees).withColumn(
        "report_time", F.date_format("datetime", "yyyy-MM-dd HH:mm"))
    forecast.write_by_site(rows, target)
    return forecast.read_by_site(spark, target, T.StructType.fromDDL(WEEK_AHEAD_FILE_SCHEMA))
