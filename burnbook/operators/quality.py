"""Data-quality audits: each returns a DataFrame of findings instead of printing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnbook.functions.expressions import ratio


def profile_columns(df: DataFrame, cols: Sequence[str], ts: str = "datetime") -> DataFrame:
    """Row count, missing count per column and first and last stamp, in one aggregation pass."""
    aggs = [F.count("*").alias("_rows"), F.min(ts).alias("first_datetime"), F.max(ts).alias("last_datetime")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]))
    return (one.select(stacked.alias("_c"), "_rows", "first_datetime", "last_datetime")
            .select("_c.column_name", F.col("_rows").alias("rows"), "_c.nulls", "first_datetime", "last_datetime"))


def join_coverage(df: DataFrame, keys: Sequence[str], sides: dict[str, str]) -> DataFrame:
    """Per key and side: all rows, rows whose joined source supplied a match, and the share.

    ``sides`` maps a side name to a boolean column that is true where the side matched.
    """
    aggs = [F.count("*").alias("total_rows")]
    aggs += [F.count_if(F.col(flag)).alias(f"_m_{name}") for name, flag in sides.items()]
    per_key = df.groupBy(*keys).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("side"), F.col(f"_m_{name}").alias("matched_rows")) for name in sides]))
    return (per_key.select(*keys, "total_rows", stacked.alias("_s"))
            .select(*keys, "_s.side", "total_rows", "_s.matched_rows",
                    (F.col("_s.matched_rows") / F.col("total_rows")).alias("matched_share")))


def reconcile_totals(stages: Sequence[tuple[str, DataFrame, str]], keys: Sequence[str]) -> DataFrame:
    """Totals of one measure at each stage, per key, with the difference from the first stage.

    ``stages`` lists ``(name, frame, column)``; NULLs count as 0.
    """
    parts = []
    for no, (name, frame, col) in enumerate(stages, start=1):
        parts.append(frame.groupBy(*keys)
                     .agg(F.coalesce(F.sum(col), F.lit(0.0)).alias("total_mw"))
                     .select(*keys, F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), "total_mw"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    first = parts[0].select(*keys, F.col("total_mw").alias("_first"))
    return (out.join(first, list(keys), "left")
            .withColumn("diff", F.col("total_mw") - F.coalesce("_first", F.lit(0.0))).drop("_first"))


def missing_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` of ``left`` that ``right`` does not have (NULL keys never match)."""
    return left.select(*keys).distinct().join(right.select(*keys), list(keys), "left_anti")


def over_limit(df: DataFrame, value: str, limit: str, excess: str | None = None) -> DataFrame:
    """Rows where ``value`` exceeds ``limit`` strictly; both must be present."""
    rows = df.filter(F.col(value).isNotNull() & F.col(limit).isNotNull() & (F.col(value) > F.col(limit)))
    return rows.withColumn(excess, F.col(value) - F.col(limit)) if excess else rows


def zero_denominators(history: DataFrame) -> DataFrame:
    """Per site, rows whose heat-rate or utilization ratio would divide by zero."""
    return history.groupBy("site").agg(
        F.count_if(F.col("daily_site_gen_mw") == 0).alias("zero_daily_gen"),
        F.count_if((F.col("daily_site_gen_mw") == 0) & F.col("daily_gas_burn_MMBtu").isNotNull()
                   & (F.col("daily_gas_burn_MMBtu") != 0)).alias("burn_without_gen"),
        F.count_if(F.col("hourly_site_gen_mw") == 0).alias("zero_hourly_gen"),
        F.count_if((F.col("hourly_site_gen_mw") > 0) & (F.col("availability_mw") == 0)).alias("gen_without_availability"))


def column_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two derivations of a value differ and the first is present."""
    return df.filter(F.col(a).isNotNull() & ~F.col(a).eqNullSafe(F.col(b)))


def incomplete_days(df: DataFrame, keys: Sequence[str] = ("site", "gas_day"), expected: int = 24) -> DataFrame:
    """Keys (site gas days) that do not have exactly ``expected`` rows."""
    return (df.groupBy(*keys).agg(F.count("*").alias("hours"))
            .filter(F.col("hours") != expected))


def heat_rate_band(history: DataFrame, lo: float = 5.0, hi: float = 20.0, min_gen: float = -1.0,
                   invert: bool = False) -> DataFrame:
    """Rows with ``lo < gas_per_mw < hi`` and daily generation above ``min_gen``; with
    ``invert`` the rows outside the band, NULL heat rates included."""
    rate = ratio("hourly_gas_burn_MMBtu", "hourly_site_gen_mw")
    rows = history.withColumn("gas_per_mw", rate)
    inside = ((F.col("gas_per_mw") > lo) & (F.col("gas_per_mw") < hi) & (F.col("daily_site_gen_mw") > min_gen))
    return rows.filter(~F.coalesce(inside, F.lit(False)) if invert else F.coalesce(inside, F.lit(False)))


def describe_by(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of non-NULL values per key."""
    c = F.col(col)
    return (df.filter(c.isNotNull()).groupBy(*keys)
            .agg(F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                 F.min(c).alias("min"), F.percentile(c, 0.25).alias("p25"), F.percentile(c, 0.5).alias("p50"),
                 F.percentile(c, 0.75).alias("p75"), F.max(c).alias("max")))
