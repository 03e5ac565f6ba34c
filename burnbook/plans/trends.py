"""Trends over the daily and per-file tables: efficiency drift, availability revisions, feed error.

* Heat-rate trend: a rolling seven-gas-day heat rate per site (burn over the generation of the
  days that have burn), to see a site's efficiency drift before single hours fall out of the
  plausible band.
* Availability revisions: each week-ahead drop file declares availability per site and hour;
  successive drops of the same hour are compared, so a planner sees what changed and when.
* Feed error: the forecast feed against the actual feed, hour by hour, summarised per month and
  measure, to see how far the forecast drivers of the models can be trusted.

Every window is partitioned by site (and hour); a partition holds one row per gas day of the
span, or one row per drop version of one hour, however many sites there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnbook import config
from burnbook.functions.expressions import heat_rate
from burnbook.plans import availability

TREND_DAYS = 7

# Forecast measure and the actual measure it is compared with, in feed column order.
FEED_PAIRS = (
    ("load", "load_forecast", "load_actual"),
    ("net_load", "net_load_forecast", "net_load_actual"),
    ("wind", "wind_forecast", "wind_actual"),
    ("temperature", "temperature_forecast", "temperature_actual"),
    ("wind_speed", "wind_speed_forecast", "wind_speed_actual"),
    ("total_offline", "total_offline_forecast", "total_outages"),
)


def heat_rate_trend(daily: DataFrame, days: int = TREND_DAYS,
                    band: tuple[float, float] = config.HEAT_RATE_BAND) -> DataFrame:
    """Rolling heat rate per site over the ``days`` gas days ending at each gas day.

    ``daily`` holds ``site, gas_day, daily_gas_burn_MMBtu, daily_site_gen_mw``. The window is a
    calendar range (missing gas days shorten it; they are not replaced by earlier ones). Only
    days with booked burn count: ``burn_window`` and ``gen_window`` sum the burn and generation of
    those days, ``days_with_burn`` counts them, and ``gas_per_mw_window`` is their ratio (NULL
    when that generation is 0). ``outside_band`` tells whether it lies outside the open band.
    """
    day_no = F.datediff(F.col("gas_day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("site").orderBy(day_no).rangeBetween(-(days - 1), 0)
    burned = F.col("daily_gas_burn_MMBtu").isNotNull()
    lo, hi = band
    rate = F.col("gas_per_mw_window")
    return (daily
            .withColumn("gas_per_mw", heat_rate("daily_gas_burn_MMBtu", "daily_site_gen_mw"))
            .withColumn("burn_window", F.sum("daily_gas_burn_MMBtu").over(w))
            .withColumn("gen_window", F.sum(F.when(burned, F.col("daily_site_gen_mw"))).over(w))
            .withColumn("days_with_burn", F.count("daily_gas_burn_MMBtu").over(w))
            .withColumn("gas_per_mw_window", heat_rate("burn_window", "gen_window"))
            .withColumn("outside_band", F.when(rate.isNotNull(), (rate <= lo) | (rate >= hi)))
            .select("site", "gas_day", "daily_gas_burn_MMBtu", "daily_site_gen_mw", "gas_per_mw",
                    "days_with_burn", "burn_window", "gen_window", "gas_per_mw_window", "outside_band"))


def drop_file_site_hours(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Site availability per hour as declared by every week-ahead drop file (not only the newest).

    One row per (source_file, site, datetime) with the file's modification time; lock files are
    never read.
    """
    drops = cells.filter(availability.in_folder(config.FORECAST_FOLDER) & ~availability.is_lock_file())
    files = drops.groupBy("source_file").agg(F.max("modified_at").alias("modified_at"))
    units = availability.unit_availability(availability.decode_unit_cells(drops, rules))
    per_file = (units.filter(F.col("site").isNotNull())
                .groupBy("source_file", "site", "datetime")
                .agg(F.coalesce(F.sum("availability_mw"), F.lit(0.0)).alias("availability_mw")))
    return per_file.join(files, "source_file")


def availability_drop_changes(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Per site and hour, each drop's declared availability against the drop before it.

    Drops of one site-hour are ordered by modification time, then path. ``version`` counts them
    from 1; the first has no previous file and a NULL change. ``change_mw`` is the declared
    value minus the previous drop's.
    """
    w = Window.partitionBy("site", "datetime").orderBy("modified_at", "source_file")
    return (drop_file_site_hours(cells, rules)
            .withColumn("version", F.row_number().over(w))
            .withColumn("previous_file", F.lag("source_file").over(w))
            .withColumn("previous_availability_mw", F.lag("availability_mw").over(w))
            .withColumn("change_mw", F.col("availability_mw") - F.col("previous_availability_mw"))
            .select("site", "datetime", "version", "source_file", "modified_at", "availability_mw",
                    "previous_file", "previous_availability_mw", "change_mw"))


def feed_forecast_error(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Monthly error of each forecast measure against its actual.

    ``forecast`` and ``actual`` hold one row per datetime (the latest record of the hour). Per
    calendar month of the stamp and measure: ``hours`` with both values, their mean absolute
    error ``mae`` and mean signed error ``bias`` (forecast minus actual), NULL without hours.
    Both sides are one row per hour, so the join is bounded by the hours of the feed.
    """
    both = forecast.join(actual, "datetime")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f).alias("forecast"), F.col(a).alias("actual"))
        for name, f, a in FEED_PAIRS]))
    rows = (both.select(F.trunc("datetime", "month").alias("month"), pairs.alias("_p"))
            .select("month", "_p.measure", (F.col("_p.forecast") - F.col("_p.actual")).alias("_err")))
    return (rows.groupBy("month", "measure")
            .agg(F.count("_err").alias("hours"), F.avg(F.abs("_err")).alias("mae"), F.avg("_err").alias("bias")))
