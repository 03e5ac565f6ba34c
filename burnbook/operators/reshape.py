"""Projections, casts and unions for wide frames whose columns drift between sources."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict casts by a column-to-type map; under ANSI mode bad input raises, never nulls."""
    return df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in types.items() if c in df.columns})


def normalize_name(name: str, strip_suffix: str | None = None) -> str:
    """Trimmed, lower-cased, inner white space collapsed; optionally without a measure suffix."""
    out = re.sub(r"\s+", " ", name.strip()).lower()
    if strip_suffix and out.endswith(strip_suffix.lower()):
        out = out[: -len(strip_suffix)].strip(" -")
    return out


def normalize_headers(df: DataFrame, strip_suffix: str | None = None) -> DataFrame:
    """Renames columns to their normalised form; columns whose names then collide are merged
    with ``coalesce`` (the first non-NULL value, in column order)."""
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        groups.setdefault(normalize_name(c, strip_suffix), []).append(c)
    cols = [(F.coalesce(*[F.col(f"`{c}`") for c in olds]) if len(olds) > 1 else F.col(f"`{olds[0]}`")).alias(new)
            for new, olds in groups.items()]
    return df.select(*cols)


def matching_columns(df: DataFrame, prefix: str = "", contains: str = "", suffix: str = "") -> list[str]:
    return [c for c in df.columns if c.startswith(prefix) and contains in c and c.endswith(suffix)]


def select_matching(df: DataFrame, prefix: str = "", contains: str = "", suffix: str = "",
                    drop: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Keeps (or drops) the columns matching a prefix, substring and suffix; ``keep`` stays."""
    hit = matching_columns(df, prefix, contains, suffix)
    if drop:
        return df.drop(*[c for c in hit if c not in keep])
    return df.select(*[F.col(f"`{c}`") for c in list(keep) + [c for c in hit if c not in keep]])


def time_column(df: DataFrame, token: str = "DATETIME") -> str | None:
    """The first column whose name contains ``token``."""
    return next((c for c in df.columns if token in c), None)


def project(df: DataFrame, lead: Sequence[str] = (), only: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Key columns first, then the rest (or only ``only`` when given), then renames."""
    rest = [c for c in (only or df.columns) if c not in lead]
    out = df.select(*lead, *rest)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_series(df: DataFrame, col: str = "loadshape", names: Iterable[str] = (),
                  like: Iterable[str] = ()) -> DataFrame:
    """Series in a list, or series matching every ``LIKE`` pattern."""
    names, like = list(names), list(like)
    if names:
        df = df.filter(F.col(col).isin(names))
    for pattern in like:
        df = df.filter(F.col(col).like(pattern))
    return df


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows missing any of ``cols`` (NaN counts as missing for doubles)."""
    return df.dropna(subset=list(cols))


def unpivot_hours(df: DataFrame, ids: Sequence[str], hours: Sequence[str], number: str = "hour_no",
                  value: str = "hourly_mw") -> DataFrame:
    """Hour columns to rows: ``(ids..., number, value)``, ``number`` counting the columns from 1.

    Empty cells stay as NULL rows. The columns are exploded by position, so the hour number
    comes with the row instead of being parsed back out of a column label.
    """
    exploded = F.posexplode(F.array(*[F.col(h).cast("double") for h in hours])).alias("_pos", value)
    return df.select(*ids, exploded).select(*ids, (F.col("_pos") + 1).alias(number), value)


def unpivot_units(df: DataFrame, ids: Sequence[str], marker: str = "high effective limit",
                  unit: str = "unit", value: str = "availability_mw") -> DataFrame:
    """Wide unit columns (headers containing ``marker``) to ``(unit, value)`` rows; the unit is
    the header before the marker without spaces and dashes, upper-cased."""
    units = [c for c in df.columns if marker in normalize_name(c)]
    names = {c: re.sub(r"[\s-]", "", normalize_name(c).split(marker)[0]).upper() for c in units}
    long = df.select(*ids, *[F.col(f"`{c}`").alias(names[c]) for c in units])
    return long.unpivot(list(ids), list(dict.fromkeys(names.values())), unit, value)


def sort_panel(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Output order for reports: mixed directions, missing values last (a final sort only)."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Appends same-schema results, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_drifting(frames: Sequence[DataFrame], strip_suffix: str | None = None) -> DataFrame | None:
    """Appends frames by normalised column name; columns absent from a frame become NULL.

    Returns None when there is nothing to append.
    """
    frames = [normalize_headers(f, strip_suffix) for f in frames]
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def rebuild_timestamp(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """A wall-clock stamp from calendar parts."""
    return F.make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))


def format_minute(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text of a stamp, for reports."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm")
