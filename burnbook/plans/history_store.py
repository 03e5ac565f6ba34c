"""The stored history: months written once, versions that say which files make up the table.

Every refresh compares digests of the input rows that bear on each month with those of the last version.
Only months whose digests differ are built again, into new folders; a new version then lists the
folders of all months. Nothing is overwritten: readers of an older version are not disturbed, a refresh
that stops half-way leaves the last version in place, and any two versions can be compared.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnbook.operators.joins import broadcast_if_small
from burnbook.plans import burn, generation, history
from burnbook.session import run_folder
from burnbook.sources.warehouse import Sources, input_signature

DAY = dt.timedelta(days=1)
# The source whose months are the months of the table: without meter rows there is no history.
METERS = "meters"


@dataclass(frozen=True)
class Version:
    """One state of the stored table."""

    number: int = 0
    signature: str | None = None
    schema: dict | None = None
    months: dict[str, str] = field(default_factory=dict)
    digests: dict[str, dict[str, str]] = field(default_factory=dict)
    rebuilt: list[str] = field(default_factory=list)


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the stored versions, oldest first."""
    path, fs = _path(spark, f"{root}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def open_version(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """A stored version, the latest unless a number is given; an empty one if nothing is stored yet."""
    known = versions(spark, root)
    if number is None and not known:
        return Version()
    path, fs = _path(spark, f"{root}/versions/{known[-1] if number is None else number}.json")
    stream = fs.open(path)
    try:
        return Version(**json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _commit(spark: SparkSession, root: str, version: Version) -> None:
    """Makes a version visible at once, by renaming its finished file."""
    draft, fs = _path(spark, f"{root}/versions/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(version.__dict__).encode()))
    stream.close()
    final, _ = _path(spark, f"{root}/versions/{version.number}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"version {version.number} of {root} was written by another run")


def read_version(spark: SparkSession, root: str, version: Version, months=None) -> DataFrame:
    """The rows of a version, or of some of its months."""
    folders = [f"{root}/{folder}" for month, folder in sorted(version.months.items()) if months is None or month in months]
    schema = T.StructType.fromJson(version.schema)
    # Year and month are folder names; they follow from the stamp.
    inside = T.StructType([f for f in schema.fields if f.name not in ("year", "month")])
    rows = spark.read.schema(inside).parquet(*folders) if folders else spark.createDataFrame([], inside)
    return rows.withColumns({"year": F.year("datetime"), "month": F.month("datetime")}).select(*schema.fieldNames())


def with_decoded_inputs(src: Sources) -> Sources:
    """The sources with sheets, feeds and the sites of meter series decoded and stored until the application ends."""
    folder = run_folder(src.spark, "decoded_inputs")
    path, fs = _path(src.spark, folder)
    fs.deleteOnExit(path)
    forecast, actual = history.feed_hours(src)
    decoded = {
        "unit_availability": history.declared_units(src).where(F.col("site").isNotNull()).select("site", "datetime", "unit", "availability_mw"),
        "forecast_hours": forecast, "actual_hours": actual,
        "series_sites": generation.series_site_assignment(src.loadshape_profile, src.series_rules).select("loadshape", "site"),
    }

    def stored(name: str) -> DataFrame:
        decoded[name].write.parquet(f"{folder}/{name}")
        return src.spark.read.schema(decoded[name].schema).parquet(f"{folder}/{name}")

    # Side by side: each alone leaves cores idle.
    with ThreadPoolExecutor(max_workers=len(decoded)) as pool:
        return replace(src, tables={**src.tables, **dict(zip(decoded, pool.map(stored, decoded)))})


def input_digests(src: Sources) -> dict[str, dict[str, str]]:
    """Per source and month, number and hash of the input rows that bear on the month's history.

    A gas day reaches into the next calendar day, and its generation decides how its burn is spread:
    meter rows bear on the days around them, booked burn on its gas day and the day after.
    """
    meters = src.loadshape_profile.join(broadcast_if_small(src.tables["series_sites"]), "loadshape", "left")
    lines = burn.burn_quantity_lines(src.gas_trades, src.trade_positions, src.position_quantities, src.area_sites)
    units = history.declared_units(src).where(F.col("site").isNotNull())
    forecast, actual = history.feed_hours(src)
    # Rows, hashed columns, stamp, and the days from the stamp's on whose months the rows bear on.
    sources = {
        METERS: (meters, ["begtime", "loadshape", "site", *generation.RAW_HOURS], "begtime", (-1, 1)),
        "burn": (lines, ["site", "gas_day", "energy"], "gas_day", (0, 1)),
        "availability": (units, ["site", "datetime", "unit", "availability_mw"], "datetime", (0,)),
        "forecast": (forecast, forecast.columns, "datetime", (0,)),
        "actual": (actual, actual.columns, "datetime", (0,)),
    }

    def by_month(name: str) -> DataFrame:
        rows, columns, stamp, days = sources[name]
        # Halves of the hashes are summed as plain numbers, which no day's rows can overflow.
        hashed = rows.select(F.to_date(stamp).alias("day"), F.xxhash64(*columns).alias("hash"))
        daily = hashed.groupBy("day").agg(F.count("*").alias("rows"), F.sum(F.shiftright("hash", 32)).alias("high"),
                                          F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
        months = F.array_distinct(F.array(*[F.date_format(F.date_add("day", d), "yyyy-MM") for d in days]))
        return daily.select(F.lit(name).alias("source"), F.explode(months).alias("month"), "rows", "high", "low")

    sums = [F.sum(F.col(c).cast("decimal(20,0)")) for c in ("rows", "high", "low")]
    digests = (reduce(DataFrame.unionByName, map(by_month, sources)).where(F.col("month").isNotNull())
               .groupBy("source", "month").agg(F.concat_ws(":", *sums).alias("digest")))
    found: dict[str, dict[str, str]] = {name: {} for name in sources}
    # One row per source and month of the calendar.
    for row in digests.collect():
        found[row["source"]][row["month"]] = row["digest"]
    return found


def _runs(months: list[str]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each run of consecutive months."""
    runs: list[tuple[dt.date, dt.date]] = []
    for month in sorted(months):
        first = dt.date.fromisoformat(f"{month}-01")
        last = (first + 31 * DAY).replace(day=1) - DAY
        if runs and runs[-1][1] + DAY == first:
            runs[-1] = (runs[-1][0], last)
        else:
            runs.append((first, last))
    return runs


def refresh(src: Sources, root: str, signature: str | None = None) -> Version:
    """Brings the table below ``root`` up to date with the inputs and returns its version.

    With the ``signature`` of the input files, equal files are not read at all. Otherwise the inputs are
    digested, and the months whose digests changed are built anew. A month whose rows were all withdrawn
    leaves the table.
    """
    spark, last = src.spark, open_version(src.spark, root)
    if last.number and signature and signature == last.signature:
        return last
    # Decoding reads every cell of every sheet and every payload: the digests and all months built below share it.
    src = with_decoded_inputs(src)
    digests = input_digests(src)
    all_months = {m for found in (*digests.values(), *last.digests.values()) for m in found}
    changed = [m for m in all_months if any(found.get(m) != last.digests.get(name, {}).get(m) for name, found in digests.items())]
    months, schema = {m: folder for m, folder in last.months.items() if m not in changed}, last.schema
    build = f"builds/{uuid.uuid4().hex}"
    for first, end in _runs([m for m in changed if m in digests[METERS]]):
        # The month's first stamp, midnight, belongs to the meter day before.
        rows = history.site_history_hourly(src, first - DAY, end)
        rows = rows.where(F.to_date("datetime").between(F.lit(first), F.lit(end)))
        schema = json.loads(rows.schema.json())
        # Partitions are split or merged to a sensible size, months kept together as far as that allows.
        rows.hint("rebalance", "year", "month").write.mode("append").partitionBy("year", "month").parquet(f"{root}/{build}")
    months |= _built_months(spark, root, build)
    if schema is None:
        schema = json.loads(history.site_history_hourly(src).schema.json())
    rebuilt = sorted(m for m in changed if m in months or m in last.months)
    known = versions(spark, root)
    version = Version((known[-1] if known else 0) + 1, signature, schema, months, digests, rebuilt)
    _commit(spark, root, version)
    return version


def _built_months(spark: SparkSession, root: str, build: str) -> dict[str, str]:
    path, fs = _path(spark, f"{root}/{build}/year=*/month=*")
    found = {}
    for folder in fs.globStatus(path) or []:
        year, month = (folder.getPath().toString().split("/")[i].split("=")[1] for i in (-2, -1))
        found[f"{int(year):04}-{int(month):02}"] = f"{build}/year={year}/month={month}"
    return found


def current_history(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The history of the landed tables, read from the stored table after bringing it up to date."""
    version = refresh(Sources(spark, source_dir), root, input_signature(spark, source_dir))
    return read_version(spark, root, version)


def month_totals(spark: SparkSession, root: str, before: Version, after: Version) -> DataFrame:
    """Per month of ``after``, rows and burn in both versions, and whether the month was written again."""
    def totals(version: Version, side: str) -> DataFrame:
        burned = F.coalesce(F.sum("hourly_gas_burn_MMBtu"), F.lit(0.0))
        return (read_version(spark, root, version).groupBy(F.trunc("datetime", "month").alias("month"))
                .agg(F.count("*").alias(f"rows_{side}"), burned.alias(f"burn_{side}_MMBtu")))

    written = [m for m, folder in after.months.items() if before.months.get(m) != folder]
    return (totals(after, "after").join(totals(before, "before"), "month", "left")
            .select("month", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after",
                    F.coalesce("burn_before_MMBtu", F.lit(0.0)).alias("burn_before_MMBtu"), "burn_after_MMBtu",
                    F.date_format("month", "yyyy-MM").isin(written).alias("rebuilt")))


# Comparing versions ---------------------------------------------------------------------------

DAY_MEASURES = {"burn_MMBtu": "daily_gas_burn_MMBtu", "generation_mw": "daily_site_gen_mw"}


def compare_days(earlier: DataFrame, later: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Site gas days that differ between two history tables: ``added``, ``removed`` or ``changed``.

    A day has changed if its number of hours differs, or its burn or generation differs by more than
    ``tolerance`` both absolutely and relative to the larger value, or is missing on one side only.
    """
    def days(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("site", "gas_day").agg(
            F.count("*").alias(f"{side}_hours"), *[F.max(c).alias(f"{side}_{name}") for name, c in DAY_MEASURES.items()])

    both = days(earlier, "earlier").join(days(later, "later"), ["site", "gas_day"], "full")

    def differs(name: str) -> Column:
        old, new = F.col(f"earlier_{name}"), F.col(f"later_{name}")
        bound = F.greatest(F.lit(1.0), F.abs(old), F.abs(new)) * tolerance
        return F.coalesce(F.abs(new - old) > bound, old.isNull() != new.isNull())

    change = (F.when(F.col("earlier_hours").isNull(), "added").when(F.col("later_hours").isNull(), "removed")
              .when((F.col("earlier_hours") != F.col("later_hours")) | differs("burn_MMBtu") | differs("generation_mw"), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("site", "gas_day", "change", *[f"{side}_{name}" for name in ("hours", *DAY_MEASURES) for side in ("earlier", "later")]))


def compare_versions(spark: SparkSession, root: str, earlier: int, later: int) -> DataFrame:
    """``compare_days`` of two stored versions; months that both take from the same files are left out.

    A gas day may reach into the next month, so the days at the edges of a differing month are read
    from its neighbours too.
    """
    old, new = open_version(spark, root, earlier), open_version(spark, root, later)
    runs = _runs([m for m in old.months.keys() | new.months.keys() if old.months.get(m) != new.months.get(m)])
    touched = F.lit(False)
    near: set[str] = set()
    for first, last in runs:
        touched |= F.col("gas_day").between(F.lit(first - DAY), F.lit(last))
        near |= {f"{day:%Y-%m}" for day in (first - DAY, last + DAY)}
        near |= {m for m in old.months.keys() | new.months.keys() if f"{first:%Y-%m}" <= m <= f"{last:%Y-%m}"}
    return compare_days(*[read_version(spark, root, v, near).where(touched) for v in (old, new)])
