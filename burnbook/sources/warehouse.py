"""Landed input tables and date-bounded scans over them."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "area_sites", "site_limits", "series_rules", "gas_trades", "trade_positions",
    "position_quantities", "loadshape_profile", "availability_cells", "market_payloads",
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed Parquet table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The input tables of the workload, read lazily from one folder of Parquet tables.

    ``tables`` replaces some of them, for example by a part of their rows. ``unit_availability`` there holds
    the availability sheets decoded already.
    """

    spark: SparkSession
    source_dir: str
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            if name in self.tables:
                return self.tables[name]
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)


# Every table that history is made of.
HISTORY_TABLES = tuple(t for t in INPUT_TABLES if t != "site_limits")


def input_signature(spark: SparkSession, source_dir: str) -> str:
    """Digest of the names, sizes and modification times of all files of the history's input tables."""
    files = []
    for name in HISTORY_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        listing = fs.listFiles(path, True) if fs.exists(path) else None
        while listing is not None and listing.hasNext():
            file = listing.next()
            files.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:12]


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: str | dt.datetime | dt.date | None) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def between_dates(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows whose stamp falls on a date in [start, end], both ends inclusive.

    Written as bounds on the raw stamp (``col >= start`` and ``col < end + 1 day``) so that the
    filter reaches the Parquet scan as a pushed-down predicate.
    """
    s, e = as_date(start), as_date(end)
    if s is not None:
        df = df.filter(F.col(col) >= F.lit(dt.datetime.combine(s, dt.time())).cast("timestamp_ntz"))
    if e is not None:
        stop = dt.datetime.combine(e + dt.timedelta(days=1), dt.time())
        df = df.filter(F.col(col) < F.lit(stop).cast("timestamp_ntz"))
    return df


def between_stamps(df: DataFrame, col: str, start=None, end=None, closed: str = "both") -> DataFrame:
    """Rows whose stamp lies between two instants; ``closed='left'`` makes the range half-open."""
    s, e = as_timestamp(start), as_timestamp(end)
    if s is not None:
        df = df.filter(F.col(col) >= F.lit(s).cast("timestamp_ntz"))
    if e is not None:
        bound = F.lit(e).cast("timestamp_ntz")
        df = df.filter(F.col(col) <= bound if closed == "both" else F.col(col) < bound)
    return df


def scan_date_range(spark: SparkSession, sql: str, start, end) -> DataFrame:
    """Runs a query with two bound stamp parameters ``:start`` and ``:end`` (both inclusive)."""
    return spark.sql(sql, args={"start": as_timestamp(start), "end": as_timestamp(end)})
