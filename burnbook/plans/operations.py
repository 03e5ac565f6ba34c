"""The calendar-day operating report of every site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_operations_report(allocated: DataFrame, available: DataFrame, forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Generation, burn, availability and temperature per site and calendar day.

    ``allocated`` is stamped at the end of its hours, availability and both feeds at their beginning. The
    hours are moved back by one first, so the hour that ends at midnight counts for the day it belongs to.
    """
    hours = allocated.select("site", F.timestamp_add("HOUR", F.lit(-1), "datetime").alias("datetime"),
                             F.col("repaired_gen_mw").alias("mw"), F.col("repaired_burn_MMBtu").alias("burn"))
    # One row for each hour of the feeds, whatever the number of sites.
    weather = forecast.select("datetime", "temperature_forecast").join(
        actual.select("datetime", "temperature_actual"), "datetime", "full")
    joined = hours.join(available.select("site", "datetime", "availability_mw"), ["site", "datetime"], "left").join(
        F.broadcast(weather), "datetime", "left")
    peak = F.max(F.struct("mw", (-F.hour("datetime")).alias("before")))
    declared = F.sum(F.when(F.col("availability_mw").isNotNull(), F.col("mw")))
    return joined.groupBy("site", F.to_date("datetime").alias("day")).agg(
        F.count("*").alias("hours"), F.sum("mw").alias("generation_mwh"), peak["mw"].alias("peak_mw"),
        (-peak["before"]).alias("peak_hour"), F.count_if(F.col("mw") > 0).alias("running_hours"),
        F.sum("burn").alias("burn_MMBtu"), F.sum("availability_mw").alias("available_mwh"),
        F.try_divide(declared, F.sum("availability_mw")).alias("utilization"),
        F.avg(F.coalesce("temperature_actual", "temperature_forecast")).alias("temperature"))
