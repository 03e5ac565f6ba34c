"""Model features and forecast grids built from the history table.

The training table turns zero burn into missing, adds 1- and 24-row burn lags and a trailing
24-row mean per site, drops incomplete rows, adds ratios and best-known drivers, and fills
missing availability with the site's median. All windows are per site in time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnbook import config
from burnbook.functions.expressions import add_hours, gas_day, gas_day_start, prefer_actual, ratio, zero_policy
from burnbook.operators.windows import add_lags, fill_gaps, trailing_mean
from burnbook.session import materialize_small

LAG_COLUMNS = ("gas_lag_1", "gas_lag_24", "gas_roll_24")


def burn_lags(history: DataFrame, col: str = config.LABEL) -> DataFrame:
    """Adds ``gas_lag_1``, ``gas_lag_24`` and ``gas_roll_24`` per site (rows, not hours)."""
    return trailing_mean(add_lags(history, ["site"], col), ["site"], col)


def with_drivers(df: DataFrame) -> DataFrame:
    """Best-known drivers: the actual where present, else the forecast."""
    return df.withColumns({
        "load_final": prefer_actual(df, "load_actual", "load_forecast"),
        "wind_final": prefer_actual(df, "wind_actual", "wind_forecast"),
        "temperature_final": prefer_actual(df, "temperature_actual", "temperature_forecast"),
    })


def training_table(history: DataFrame) -> DataFrame:
    """Model rows: history plus ratios, drivers, burn lags and imputed availability.

    Zero burn becomes NULL before the lags; rows missing burn or any lag are dropped; then a
    missing availability takes the median of the site's remaining availability. Utilization
    uses the value before imputation. The lag windows and the median window share one
    partitioning by site.
    """
    rows = history.withColumn(config.LABEL, zero_policy(config.LABEL, "zero_to_null"))
    rows = burn_lags(rows)
    rows = rows.filter(F.col(config.LABEL).isNotNull()
                       & F.col("gas_lag_1").isNotNull() & F.col("gas_lag_24").isNotNull()
                       & F.col("gas_roll_24").isNotNull())
    rows = with_drivers(rows.withColumns({
        "utilization": ratio("hourly_site_gen_mw", "availability_mw"),
        "gas_per_mw": ratio(config.LABEL, "hourly_site_gen_mw"),
    }))
    median = F.median("availability_mw").over(Window.partitionBy("site"))
    return (rows.withColumn("availability_imputed", F.col("availability_mw").isNull())
            .withColumn("availability_mw", F.coalesce("availability_mw", median))
            .select(*history.columns, "utilization", "gas_per_mw", "load_final", "wind_final",
                    "temperature_final", *LAG_COLUMNS, "availability_imputed"))


def utilization_profile(history: DataFrame) -> DataFrame:
    """Mean utilization (generation over availability) per site and hour of day."""
    return (history.groupBy("site", F.hour("datetime").alias("hour"))
            .agg(F.avg(ratio("hourly_site_gen_mw", "availability_mw")).alias("utilization")))


def heat_rate_profile(history: DataFrame) -> DataFrame:
    """Exact median of the hourly heat rate per site and hour of day."""
    return (history.groupBy("site", F.hour("datetime").alias("hour"))
            .agg(F.median(ratio(config.LABEL, "hourly_site_gen_mw")).alias("gas_per_mw")))


def horizon_start(as_of: dt.datetime, hour: int = config.GAS_DAY_START_HOUR) -> dt.datetime:
    """First hour-ending stamp of the horizon: the latest ``hour``:00 at or before ``as_of``,
    plus one hour, so that the horizon is made of whole gas days."""
    day = (as_of - dt.timedelta(hours=hour)).date()
    return dt.datetime.combine(day, dt.time(hour)) + dt.timedelta(hours=1)


def horizon_grid(sites: DataFrame, as_of: dt.datetime, hours: int = config.HORIZON_HOURS) -> DataFrame:
    """Every site times every hour of the horizon, with its gas day."""
    start = horizon_start(as_of)
    stamps = F.sequence(F.lit(0), F.lit(hours - 1))
    grid = sites.select("site").distinct().select(
        "site", F.explode(stamps).alias("_h"))
    ts = add_hours(F.lit(start).cast("timestamp_ntz"), F.col("_h"))
    return grid.select("site", ts.alias("datetime"), gas_day(ts).alias("gas_day"))


def horizon_availability(grid: DataFrame, future: DataFrame) -> DataFrame:
    """Future availability on the grid, gaps filled forward then backward within each site."""
    rows = grid.select("site", "datetime").join(future, ["site", "datetime"], "left")
    return (fill_gaps(rows, ["site"], "availability_mw", flag="filled")
            .select("site", "datetime", "availability_mw", "filled"))


def utilization_lookup(history: DataFrame) -> DataFrame:
    """Per site and hour of day: the mean utilization, and the site's last known utilization.

    One aggregation over history by (site, hour) yields the mean and each hour's latest non-NULL
    value with its stamp; a window over that small table (24 rows per site) then picks the
    site's latest. History is read once.
    """
    u = ratio("hourly_site_gen_mw", "availability_mw")
    known = F.when(u.isNotNull(), F.col("datetime"))
    per_hour = (history.groupBy("site", F.hour("datetime").alias("hour"))
                .agg(F.avg(u).alias("utilization"), F.max_by(u, known).alias("_u_at"), F.max(known).alias("_at")))
    site = Window.partitionBy("site")
    return (per_hour.withColumn("_last_u", F.max_by("_u_at", "_at").over(site))
            .select("site", "hour", "utilization", "_last_u"))


def future_frame(grid: DataFrame, availability: DataFrame, history: DataFrame,
                 forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """The week-ahead grid of model inputs: availability, utilization, drivers and calendar.

    Utilization comes from the site's hour-of-day profile, else its last known value. Both
    lookups and the hourly feeds are small (sites x 24, sites, hours of the horizon).
    """
    lookup = materialize_small(utilization_lookup(history))
    last_known = lookup.select("site", "_last_u").distinct()
    rows = (grid.join(availability.select("site", "datetime", "availability_mw"), ["site", "datetime"], "left")
            .withColumn("hour", F.hour("datetime"))
            .join(lookup.drop("_last_u"), ["site", "hour"], "left")
            .join(last_known, "site", "left")
            .withColumn("utilization", F.coalesce("utilization", "_last_u"))
            .join(forecast, "datetime", "left")
            .join(actual, "datetime", "left"))
    rows = with_drivers(rows)
    return rows.select("site", "datetime", "gas_day", "hour", F.weekday("datetime").alias("day_of_week"),
                       F.month("datetime").alias("month"), "availability_mw", "utilization",
                       "load_final", "wind_final", "temperature_final")


def dense_grid(history: DataFrame, first_day: dt.date, last_day: dt.date,
               offset_hours: int = config.GAS_DAY_OFFSET_HOURS) -> DataFrame:
    """Every observed gas day times every site times its 24 hour-ending stamps.

    Built without a cross join: each site explodes the calendar between the first and last
    observed day, a semi join keeps the observed days, and the 24 hours are exploded; history
    values are attached by a left join on (site, datetime).
    """
    days = history.select("gas_day").distinct()
    sites = history.select("site").distinct()
    calendar = sites.select("site", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("gas_day"))
    observed = calendar.join(days, "gas_day", "left_semi")
    start = add_hours(F.to_timestamp_ntz(F.date_format("gas_day", "yyyy-MM-dd")), offset_hours)
    grid = observed.select("site", "gas_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    grid = grid.select("site", "gas_day", add_hours(start, F.col("_h")).alias("datetime"))
    values = history.select("site", "datetime", config.LABEL, "hourly_site_gen_mw")
    return grid.join(values, ["site", "datetime"], "left")


__all__ = [
    "burn_lags", "training_table", "utilization_profile", "heat_rate_profile", "horizon_start",
    "horizon_grid", "horizon_availability", "future_frame", "dense_grid", "gas_day_start",
]
