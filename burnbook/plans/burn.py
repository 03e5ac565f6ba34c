"""Daily gas burn from trades: which quantity lines count, and their totals per area and site.

A quantity line counts as burn when its position and that position's trade exist, the strategy
is ``Burn``, the trade is neither void nor missing a status, the line is active and its area is
not an excluded (storage) area. Areas are compared upper-cased and trimmed; an area with no
site of its own passes through as its own site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnbook import config
from burnbook.functions.expressions import norm_key
from burnbook.sources.warehouse import between_dates


def area_map(area_sites: DataFrame) -> DataFrame:
    """One row per normalized area: its site (NULL when none) and whether it is excluded."""
    return (area_sites
            .groupBy(norm_key("marketarea").alias("area"))
            .agg(F.max("site").alias("mapped_site"), F.bool_or("excluded").alias("area_excluded")))


def burn_quantity_lines(trades: DataFrame, positions: DataFrame, quantities: DataFrame,
                        area_sites: DataFrame, start=None, end=None) -> DataFrame:
    """The quantity rows that count as burn, with normalized area, site and gas day."""
    return counting_lines(trades, positions, quantities, area_sites, start, end).drop("begtime")


def counting_lines(trades: DataFrame, positions: DataFrame, quantities: DataFrame,
                   area_sites: DataFrame, start=None, end=None) -> DataFrame:
    """:func:`burn_quantity_lines` with the stamps of the bookings; ``quantities`` may be a stream."""
    q = between_dates(quantities.filter(F.col("posstatus") == F.lit(True)), "begtime", start, end)
    p = positions.filter(F.col("strategy") == F.lit(config.BURN_STRATEGY))
    t = trades.filter(F.col("tradestatus").isNotNull()
                      & (F.col("tradestatus") != F.lit(config.VOID_STATUS))).select("trade")
    lines = (q.join(p.select("position", "trade", "marketarea"), "position")
             .join(t, "trade")
             .withColumn("marketarea", norm_key("marketarea")))
    areas = area_map(area_sites)
    return (lines.join(areas, lines["marketarea"] == areas["area"], "left")
            .filter(~F.coalesce(F.col("area_excluded"), F.lit(False)))
            .select("position", "trade", "marketarea",
                    F.coalesce("mapped_site", "marketarea").alias("site"),
                    F.to_date("begtime").alias("gas_day"), "energy", "begtime"))


def daily_site_burn(lines: DataFrame) -> DataFrame:
    """Burn per site and gas day; NULL energies count as 0; several areas of a site add up."""
    return (lines.groupBy("gas_day", "site")
            .agg(F.coalesce(F.sum("energy"), F.lit(0.0)).alias("daily_gas_burn_MMBtu")))


def daily_area_burn(lines: DataFrame) -> DataFrame:
    """Burn per normalized area and gas day, before areas are mapped to sites."""
    return lines.groupBy("marketarea", "gas_day").agg(F.sum("energy").alias("energy"))


def area_site_assignment(positions: DataFrame, area_sites: DataFrame) -> DataFrame:
    """Site and exclusion flag of every traded area; unmapped areas pass through."""
    traded = positions.select(norm_key("marketarea").alias("marketarea")).distinct()
    areas = area_map(area_sites)
    return (traded.join(areas, traded["marketarea"] == areas["area"], "left")
            .select("marketarea",
                    F.coalesce("mapped_site", "marketarea").alias("site"),
                    F.coalesce("area_excluded", F.lit(False)).alias("excluded")))


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Rows whose date equals the table's maximum (a semi join to a one-row aggregate)."""
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")
