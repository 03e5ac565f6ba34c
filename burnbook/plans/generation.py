"""Metered generation: wide daily meter rows to unit-hour, site-hour and site-day tables.

Each meter row holds one day of one series in 24 hour-ending columns ``he1 .. he24``.
Sub-hourly series hold many rows per day whose values add up to the hour; they are summed
per day and series first (map-side partial aggregation keeps that shuffle small). Exact repeats
of the other series are kept once; corrected rows with other values all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnbook import config
from burnbook.functions.expressions import add_hours, gas_day, hour_ending_label, hour_label
from burnbook.operators.joins import broadcast_if_small
from burnbook.operators.matching import first_rule_by_substring
from burnbook.operators.reshape import unpivot_hours
from burnbook.session import materialize_small
from burnbook.sources.warehouse import between_dates

RAW_HOURS = [f"he{n}" for n in range(1, 25)]
HOURS = [f"he{n:02d}" for n in range(1, 25)]


def subhourly_rollup(profile: DataFrame, start=None, end=None,
                     suffix: str = config.SUBHOURLY_SUFFIX) -> DataFrame:
    """Sub-hourly rows summed into one row per (begtime, loadshape), hour by hour.

    A sum, not a mean; NULL only when every value of the hour is NULL.
    """
    rows = between_dates(profile, "begtime", start, end).filter(F.col("loadshape").endswith(suffix))
    return (rows.groupBy("begtime", "loadshape")
            .agg(*[F.sum(raw).alias(h) for raw, h in zip(RAW_HOURS, HOURS)]))


def daily_meter_rows(profile: DataFrame, start=None, end=None,
                     suffix: str = config.SUBHOURLY_SUFFIX) -> DataFrame:
    """One wide row per day and series: sub-hourly series rolled up, other repeats kept once."""
    hourly = (between_dates(profile, "begtime", start, end)
              .filter(~F.col("loadshape").endswith(suffix))
              .select("begtime", "loadshape", *[F.col(r).alias(h) for r, h in zip(RAW_HOURS, HOURS)])
              .distinct())
    return subhourly_rollup(profile, start, end, suffix).unionByName(hourly)


def series_site_assignment(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Site of each distinct loadshape: the lowest-numbered rule whose pattern occurs in it.

    Case never matters; a series matching no rule gets site ``N/A`` and a NULL rule number.
    """
    names = materialize_small(series.select("loadshape").distinct())
    matched = first_rule_by_substring(names, "loadshape", rules, "rule_no", "pattern", "site")
    return (names.join(matched, "loadshape", "left")
            .select("loadshape", "rule_no", F.coalesce("site", F.lit("N/A")).alias("site")))


def site_meter_rows(profile: DataFrame, rules: DataFrame, start=None, end=None,
                    suffix: str = config.SUBHOURLY_SUFFIX, sites: DataFrame | None = None) -> DataFrame:
    """The wide daily meter rows with the site of their series, matched by the rules unless ``sites`` are given."""
    wide = daily_meter_rows(profile, start, end, suffix)
    if sites is not None:
        return wide.join(broadcast_if_small(sites), "loadshape", "left")
    series = between_dates(profile, "begtime", start, end).select("loadshape")
    # One row per meter series: broadcast after its size is checked, so the wide meter rows are
    # never shuffled just to receive their site.
    sites = broadcast_if_small(materialize_small(series_site_assignment(series, rules).select("loadshape", "site")))
    return wide.join(sites, "loadshape", "left")


def unit_generation_hourly(profile: DataFrame, rules: DataFrame, start=None, end=None,
                           suffix: str = config.SUBHOURLY_SUFFIX) -> DataFrame:
    """One row per series and hour-ending stamp with gas day and site; NULLs and spikes kept.

    The site is attached to the wide rows before the unpivot, so the join sees 1/24 of the rows.
    The 24 hour columns are exploded by position (empty cells stay as NULL rows).
    """
    long = unpivot_hours(site_meter_rows(profile, rules, start, end, suffix), ["begtime", "loadshape", "site"], HOURS)
    n = F.col("hour_no")
    ts = add_hours("begtime", n)
    return long.select(ts.alias("datetime"), gas_day(ts).alias("gas_day"), hour_label(n).alias("hour"), "site",
                       "loadshape", "hourly_mw")


def site_generation_hourly(units: DataFrame) -> DataFrame:
    """Generation per site and hour-ending stamp; NULLs skipped, 0 when all are NULL."""
    return (units.groupBy("site", "datetime")
            .agg(F.coalesce(F.sum("hourly_mw"), F.lit(0.0)).alias("hourly_site_gen_mw"))
            .select("datetime", gas_day("datetime").alias("gas_day"),
                    hour_ending_label("datetime").alias("hour"), "site", "hourly_site_gen_mw"))


def summed_site_hours(profile: DataFrame, rules: DataFrame, start=None, end=None,
                      suffix: str = config.SUBHOURLY_SUFFIX, sites: DataFrame | None = None) -> DataFrame:
    """``site_generation_hourly`` straight from the meter rows.

    A site's series are summed while a day is still one row, so a task holds one sum a site and day and
    not 24 for each series. The hours are then gathered by gas day, which also serves sums over gas days.
    """
    days = (site_meter_rows(profile, rules, start, end, suffix, sites).groupBy("site", "begtime")
            .agg(*[F.sum(F.col(h).cast("double")).alias(h) for h in HOURS]))
    ts = add_hours("begtime", F.col("hour_no"))
    hours = unpivot_hours(days, ["begtime", "site"], HOURS).select("site", gas_day(ts).alias("gas_day"), ts.alias("datetime"), "hourly_mw")
    # Stamps of different rows can meet in one hour where a row doesn't begin at midnight.
    return (hours.repartition("site", "gas_day").groupBy("site", "gas_day", "datetime")
            .agg(F.coalesce(F.sum("hourly_mw"), F.lit(0.0)).alias("hourly_site_gen_mw"))
            .select("datetime", "gas_day", hour_ending_label("datetime").alias("hour"), "site", "hourly_site_gen_mw"))


def site_generation_daily(units: DataFrame) -> DataFrame:
    """Generation per site and gas day (hour ending 10:00 through hour ending 09:00)."""
    return (units.groupBy("gas_day", "site")
            .agg(F.coalesce(F.sum("hourly_mw"), F.lit(0.0)).alias("daily_site_gen_mw")))


def spike_repaired_generation(units: DataFrame, limit: float = config.SPIKE_LIMIT_MW) -> DataFrame:
    """Readings above ``limit`` removed; every gap takes the last good reading of its series.

    The window is partitioned by series and ordered by time: values never cross series, and a
    series holds at most one row per hour of the span (plus corrections), so no partition grows
    with the number of series or sites.
    """
    w = (Window.partitionBy("loadshape")
         .orderBy("datetime", F.col("raw_mw").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    good = F.when(F.col("raw_mw") <= F.lit(limit), F.col("raw_mw"))
    return (units.withColumnRenamed("hourly_mw", "raw_mw")
            .withColumn("hourly_mw", F.last(good, ignorenulls=True).over(w))
            .select("datetime", "gas_day", "hour", "site", "loadshape", "raw_mw", "hourly_mw"))


def spike_repair_summary(repaired: DataFrame, limit: float = config.SPIKE_LIMIT_MW) -> DataFrame:
    """Per series, what the spike repair changed: readings above ``limit`` removed (count and
    MW), gaps filled from the last good reading (count and MW), and readings still missing.

    Only series where something was removed, filled or is still missing are listed. One
    aggregation per series, combined map-side before the shuffle.
    """
    raw, fixed = F.col("raw_mw"), F.col("hourly_mw")
    spike = raw > F.lit(limit)
    gap = raw.isNull() | spike
    filled = gap & fixed.isNotNull()
    return (repaired.groupBy("site", "loadshape")
            .agg(F.count_if(spike).alias("removed_readings"),
                 F.coalesce(F.sum(F.when(spike, raw)), F.lit(0.0)).alias("removed_mw"),
                 F.count_if(filled).alias("filled_readings"),
                 F.coalesce(F.sum(F.when(filled, fixed)), F.lit(0.0)).alias("filled_mw"),
                 F.count_if(fixed.isNull()).alias("missing_readings"))
            .filter((F.col("removed_readings") + F.col("filled_readings") + F.col("missing_readings")) > 0))


__all__ = [
    "HOURS", "subhourly_rollup", "daily_meter_rows", "series_site_assignment",
    "site_meter_rows", "unit_generation_hourly", "site_generation_hourly", "summed_site_hours", "site_generation_daily",
    "spike_repaired_generation", "spike_repair_summary", "hour_label",
]
