"""The hourly history table: one row per site and hour-ending stamp.

Site-hour generation is the spine of five left joins: daily burn and daily generation on
(site, gas_day), site availability on (site, datetime), and the forecast and actual feeds on
datetime alone (every site shares one market). Each day's burn is spread over its hours in
proportion to generation.

Physical plan: generation is summed per site-hour with map-side partial aggregation; daily
generation is a window sum over (site, gas_day), which also leaves the rows partitioned for the
burn join, so that join shuffles only the small burn side. The feeds are cut to one row per hour
and broadcast: their size is bounded by the hours of the range and does not grow with sites.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnbook.functions.expressions import with_calendar
from burnbook.plans import availability, burn, generation, market
from burnbook.sources.warehouse import Sources, as_date, between_stamps

HISTORY_COLUMNS = (
    "datetime", "site", "year", "month", "day", "hour", "hour_end", "day_of_week", "gas_day",
    "hourly_gas_burn_MMBtu", "daily_gas_burn_MMBtu", "hourly_site_gen_mw", "daily_site_gen_mw",
    "availability_mw", *market.FORECAST_MEASURES, *market.ACTUAL_MEASURES,
)


def allocate_daily_to_hourly(df: DataFrame, on_zero: str = "null", burn: str = "daily_gas_burn_MMBtu",
                             hourly: str = "hourly_site_gen_mw", daily: str = "daily_site_gen_mw") -> DataFrame:
    """``hourly_gas_burn_MMBtu = burn * hourly / daily`` generation.

    When daily generation is 0 the result is NULL, or ``burn / 24`` with ``on_zero='even'``;
    it is NULL when burn or daily generation is NULL.
    """
    if on_zero not in ("null", "even"):
        raise ValueError(f"on_zero must be 'null' or 'even', not {on_zero!r}")
    share = F.try_divide(F.col(burn) * F.col(hourly), F.col(daily))
    zero = F.col(burn) / F.lit(24.0) if on_zero == "even" else F.lit(None).cast("double")
    return df.withColumn("hourly_gas_burn_MMBtu", F.when(F.col(daily) == 0, zero).otherwise(share))


def with_daily_generation(site_hourly: DataFrame) -> DataFrame:
    """Adds the site's gas-day total of generation as a window sum over (site, gas_day)."""
    day = Window.partitionBy("site", "gas_day")
    return site_hourly.withColumn("daily_site_gen_mw", F.sum("hourly_site_gen_mw").over(day))


def burn_range_start(start):
    """Burn is read from a day before the range: the first hours belong to the previous gas day."""
    s = as_date(start)
    return None if s is None else s - dt.timedelta(days=1)


def stamp_range(start, end) -> tuple[dt.datetime | None, dt.datetime | None]:
    """First and last hour-ending stamp of the meter days in [start, end]; an open end gives None."""
    s, e = as_date(start), as_date(end)
    return (None if s is None else dt.datetime.combine(s, dt.time(1)),
            None if e is None else dt.datetime.combine(e + dt.timedelta(days=1), dt.time()))


def allocated_site_hours(src: Sources, start=None, end=None, on_zero: str = "null") -> DataFrame:
    """Site-hour generation with daily generation, daily burn and allocated hourly burn.

    A gas day reaches into the next meter day, so generation is read a day wider on both sides and
    cut to the range after the daily sums: the burn of the first and last gas day is spread over all
    their hours, and a range gives the same rows as a run over everything.
    """
    s, e, day = as_date(start), as_date(end), dt.timedelta(days=1)
    metered = generation.summed_site_hours(src.loadshape_profile, src.series_rules,
                                           None if s is None else s - day, None if e is None else e + day,
                                           sites=src.tables.get("series_sites"))
    hours = between_stamps(with_daily_generation(metered), "datetime",
                           *stamp_range(start, end))
    lines = burn.burn_quantity_lines(src.gas_trades, src.trade_positions, src.position_quantities,
                                     src.area_sites, burn_range_start(start), end)
    daily = burn.daily_site_burn(lines)
    return allocate_daily_to_hourly(hours.join(daily, ["site", "gas_day"], "left"), on_zero)


def latest_forecast(payloads: DataFrame) -> DataFrame:
    return market.latest_per_hour(market.forecast_records(payloads), market.FORECAST_MEASURES)


def latest_actual(payloads: DataFrame) -> DataFrame:
    return market.latest_per_hour(market.actual_records(payloads), market.ACTUAL_MEASURES)


def declared_units(src: Sources) -> DataFrame:
    """Declared availability per unit and hour: ``unit_availability`` of the sources, else decoded from the sheets."""
    if "unit_availability" in src.tables:
        return src.tables["unit_availability"]
    return availability.unit_availability_hourly(src.availability_cells, src.series_rules)


def feed_hours(src: Sources) -> tuple[DataFrame, DataFrame]:
    """The latest forecast and actual measures per hour: ``forecast_hours`` and ``actual_hours`` of the sources, else parsed."""
    if "forecast_hours" in src.tables:
        return src.tables["forecast_hours"], src.tables["actual_hours"]
    return latest_forecast(src.market_payloads), latest_actual(src.market_payloads)


MATCH_FLAGS = ("_availability_matched", "_forecast_matched", "_actual_matched")


def site_history_hourly(src: Sources, start=None, end=None, match_flags: bool = False) -> DataFrame:
    """The 28-column history table for generation dated in [start, end] (all when omitted).

    With ``match_flags`` three boolean columns tell whether availability and each feed
    supplied a row, for coverage audits.
    """
    hours = allocated_site_hours(src, start, end)
    avail = availability.site_totals(between_stamps(declared_units(src), "datetime", *stamp_range(start, end)))
    # Bounded by the hours of the feed, independent of the number of sites: safe to broadcast.
    fc, ac = map(F.broadcast, feed_hours(src))
    if match_flags:
        avail = avail.withColumn(MATCH_FLAGS[0], F.lit(True))
        fc = fc.withColumn(MATCH_FLAGS[1], F.lit(True))
        ac = ac.withColumn(MATCH_FLAGS[2], F.lit(True))
    joined = (hours.join(avail, ["site", "datetime"], "left")
              .join(fc, "datetime", "left")
              .join(ac, "datetime", "left")
              .drop("gas_day"))
    extra = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in MATCH_FLAGS] if match_flags else []
    return with_calendar(joined, "datetime").select(*HISTORY_COLUMNS, *extra)


def write_history(spark: SparkSession, rows: DataFrame, path: str, start=None, end=None) -> None:
    """Writes history partitioned by year and month; a re-run replaces exactly its range.

    Without a range the whole table is replaced. With one, open at an end that is missing, the new
    months are first completed with the rows outside the range and staged as a whole beside the
    table; then they replace the table's months. A run that stops in between leaves the finished
    staging folder, and the next run moves it in before anything else.
    """
    lo, hi = stamp_range(start, end)
    changes = f"{path.rstrip('/')}.changes"
    for folder in _unapplied(spark, changes):
        _apply(spark, folder, path)
    if (lo is None and hi is None) or not _exists(spark, path):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(path)
        return
    month = F.col("year") * 12 + F.col("month")
    touched = month.between(lo.year * 12 + lo.month if lo else 0, hi.year * 12 + hi.month if hi else 12 * 10_000)
    old = spark.read.parquet(path).filter(touched)
    outside = F.lit(False)
    if lo:
        outside |= F.col("datetime") < F.lit(lo).cast("timestamp_ntz")
    if hi:
        outside |= F.col("datetime") > F.lit(hi).cast("timestamp_ntz")
    staging = f"{changes}/{uuid.uuid4().hex}"
    rows.select(*HISTORY_COLUMNS).unionByName(old.filter(outside).select(*HISTORY_COLUMNS)).write.parquet(staging)
    _apply(spark, staging, path)
    _remove(spark, staging)


APPLIED = "_APPLIED"


def _apply(spark: SparkSession, staging: str, path: str) -> None:
    """Replaces the table's months that a finished staging folder holds, then marks the folder."""
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    p, fs = _fs(spark, f"{staging}/{APPLIED}")
    fs.create(p).close()


def _unapplied(spark: SparkSession, changes: str) -> list[str]:
    """Staging folders that were finished but not moved in, oldest first."""
    p, fs = _fs(spark, changes)
    if not fs.exists(p):
        return []
    folders = sorted(fs.listStatus(p), key=lambda f: f.getModificationTime())
    names = [f.getPath().toString() for f in folders]
    return [n for n in names if _exists(spark, f"{n}/_SUCCESS") and not _exists(spark, f"{n}/{APPLIED}")]


def shift_to_meter_day(df: DataFrame) -> DataFrame:
    """Adds ``_meter_day``: the meter-row date of an hour-ending stamp (midnight is he24 of the
    previous date), the date that history ranges are expressed in."""
    return df.withColumn("_meter_day", F.timestamp_add("HOUR", F.lit(-1), F.col("datetime")))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def _remove(spark: SparkSession, path: str) -> None:
    """Removes a staging folder this module created in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
