"""Column-to-Column expressions for stamps, labels, lenient parsing and physical ratios.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
Divisions use ``try_divide``: a zero or missing divisor gives NULL instead of an error or an
infinity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnbook import config

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: ColumnLike) -> Column:
    """Upper-cased, trimmed text: the comparison form of area names and codes."""
    return F.upper(F.trim(_col(c)))


def add_hours(ts: ColumnLike, hours: ColumnLike | int) -> Column:
    """A timestamp moved by a whole number of hours (negative moves back)."""
    n = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_add("HOUR", n, _col(ts))


def hour_ending_ts(day: ColumnLike, n: ColumnLike | int) -> Column:
    """Date plus n hours: hour-ending column ``heN`` of a day; 24 rolls into the next date."""
    return add_hours(_col(day).cast("timestamp_ntz"), n)


def gas_day(ts: ColumnLike, offset_hours: int = config.GAS_DAY_OFFSET_HOURS) -> Column:
    """Gas day of a stamp: the date of the stamp moved back ``offset_hours``."""
    return F.to_date(add_hours(ts, -offset_hours))


def hour_label(n: ColumnLike) -> Column:
    """``he`` plus the two-digit hour-ending number: 7 -> ``he07``."""
    return F.concat(F.lit("he"), F.lpad(_col(n).cast("string"), 2, "0"))


def hour_number(label: ColumnLike) -> Column:
    """The number in an hour label: ``he07`` -> 7; NULL when there is none."""
    digits = F.regexp_extract(_col(label), r"(\d+)", 1)
    return F.when(digits != "", digits.cast("int"))


def hour_ending_label(ts: ColumnLike) -> Column:
    """Hour label of an hour-ending stamp; midnight is ``he24`` of the previous date."""
    h = F.hour(_col(ts))
    return hour_label(F.when(h == 0, F.lit(24)).otherwise(h))


def hour_end_label(ts: ColumnLike, pad: bool = False) -> Column:
    """``HE`` plus (hour + 1) of an hour-beginning stamp; zero-padded when ``pad``."""
    return F.format_string("HE%02d" if pad else "HE%d", F.hour(_col(ts)) + 1)


def calendar_columns(ts: ColumnLike) -> dict[str, Column]:
    """Calendar parts of a stamp: hour 0-23, weekday with Monday = 0, day, month, year."""
    t = _col(ts)
    return {
        "year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t),
        "day_of_week": F.weekday(t),
    }


def with_calendar(df: DataFrame, ts: str = "datetime",
                  offset_hours: int = config.GAS_DAY_OFFSET_HOURS) -> DataFrame:
    """Adds year, month, day, hour, day_of_week, hour_end and gas_day computed from ``ts``."""
    cols = calendar_columns(ts)
    cols["hour_end"] = hour_end_label(ts)
    cols["gas_day"] = gas_day(ts, offset_hours)
    return df.withColumns(cols)


def parse_timestamp(c: ColumnLike, formats: Sequence[str]) -> Column:
    """Wall-clock text to ``timestamp_ntz`` by the first format that fits; junk gives NULL.

    Parsing and the cast to NTZ both use the session zone, which the engine pins to UTC, so
    no daylight-saving rule moves a stamp. A failed parse costs many times a good one, so texts
    without a format's separators are not tried with it.
    """
    def parsed(fmt: str) -> Column:
        fits = reduce(and_, [_col(c).contains(mark) for mark in sorted(set(fmt) & set("-/:"))], F.lit(True))
        return F.when(fits, F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz"))

    tries = [parsed(fmt) for fmt in formats]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def from_serial_date(days: ColumnLike, epoch: str = config.SERIAL_DATE_EPOCH) -> Column:
    """Spreadsheet day number (days since 1899-12-30) to a stamp rounded to the hour.

    Numbers outside the calendar (beyond year 9999 either way) give NULL.
    """
    d = _col(days)
    hours = F.round(d * 24).try_cast("bigint")
    stamp = F.timestamp_add("HOUR", hours, F.lit(epoch).cast("timestamp_ntz"))
    return F.when(F.abs(d) < F.lit(SERIAL_DAYS_LIMIT), stamp)


# Day numbers beyond this many days from the epoch leave the calendar (year 9999).
SERIAL_DAYS_LIMIT = 2958466


def to_hour_beginning(ts: ColumnLike) -> Column:
    """Moves an hour-ending stamp back one hour."""
    return add_hours(ts, -1)


NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: ColumnLike) -> Column:
    """Lenient number: trimmed text read as a double; NULL and all else give NULL.

    The text is checked first because the cast also takes type suffixes (``12d``) and ``inf``.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def row_sum(cols: Sequence[ColumnLike], min_count: int = 0) -> Column:
    """Sum across columns skipping NULLs; all NULL gives 0, or NULL when ``min_count`` is 1."""
    cs = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs[1:]), F.coalesce(cs[0], F.lit(0.0)))
    if min_count <= 0:
        return total
    present = sum((c.isNotNull().cast("int") for c in cs[1:]), cs[0].isNotNull().cast("int"))
    return F.when(present >= min_count, total)


def row_mean(cols: Sequence[ColumnLike]) -> Column:
    """Mean across columns skipping NULLs; NULL when all are NULL."""
    cs = [_col(c) for c in cols]
    present = sum((c.isNotNull().cast("int") for c in cs[1:]), cs[0].isNotNull().cast("int"))
    return F.try_divide(row_sum(cs), present.cast("double"))


def mask_zero_sum(value: ColumnLike, cols: Sequence[ColumnLike]) -> Column:
    """Blanks ``value`` when its inputs sum to 0 (so -5, 0, 5 is blanked too)."""
    return F.when(row_sum(cols) != 0, _col(value))


def total_offline(gas: ColumnLike, coal: ColumnLike) -> Column:
    """Gas plus coal capacity offline; NULL if either is."""
    return _col(gas) + _col(coal)


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den; NULL on a zero or NULL divisor."""
    return F.try_divide(_col(num), _col(den))


def heat_rate(burn: ColumnLike, gen: ColumnLike) -> Column:
    """MMBtu burned per MWh generated; NULL on zero or missing generation."""
    return ratio(burn, gen)


def utilization(gen: ColumnLike, availability: ColumnLike) -> Column:
    """Generation over declared availability, not capped at 1."""
    return ratio(gen, availability)


def implied_mw(burn: ColumnLike, rate: ColumnLike) -> Column:
    """Predicted burn converted back to generation."""
    return ratio(burn, rate)


def prefer_actual(df: DataFrame, actual: str, forecast: str) -> Column:
    """The actual where present, else the forecast; either column may be absent."""
    present = [F.col(c) for c in (actual, forecast) if c in df.columns]
    if not present:
        return F.lit(None).cast("double")
    return present[0] if len(present) == 1 else F.coalesce(*present)


def zero_policy(c: ColumnLike, mode: str) -> Column:
    """``zero_to_null`` treats zero burn as missing; ``null_to_zero`` treats missing as zero."""
    if mode == "zero_to_null":
        return F.nullif(_col(c), F.lit(0.0))
    if mode == "null_to_zero":
        return F.coalesce(_col(c), F.lit(0.0))
    raise ValueError(f"unknown zero policy {mode!r}")


def constrain_prediction(pred: ColumnLike, availability: ColumnLike,
                         capacity: ColumnLike | float = config.DEFAULT_CAPACITY_MW,
                         rate: ColumnLike | float = config.DEFAULT_HEAT_RATE) -> Column:
    """Caps a burn prediction by availability.

    0 when availability <= 1, else pred * min(availability / capacity, 1); then 0 when the
    implied generation pred / rate is negative; NULL when availability is NULL.
    """
    cap = F.lit(capacity) if isinstance(capacity, (int, float)) else _col(capacity)
    hr = F.lit(rate) if isinstance(rate, (int, float)) else _col(rate)
    a = _col(availability)
    scaled = _col(pred) * F.least(F.try_divide(a, cap), F.lit(1.0))
    capped = F.when(a <= 1, F.lit(0.0)).otherwise(scaled)
    return (F.when(a.isNull(), F.lit(None).cast("double"))
            .when(F.try_divide(capped, hr) < 0, F.lit(0.0))
            .otherwise(capped))


def gas_day_start(as_of: ColumnLike, hour: int = config.GAS_DAY_START_HOUR) -> Column:
    """The latest ``hour``:00 at or before an instant."""
    day = F.to_date(add_hours(as_of, -hour))
    return add_hours(F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")), hour)


def last_parenthesised(c: ColumnLike) -> Column:
    """The text inside the last pair of parentheses: ``Zone 1 (WIND)`` -> ``WIND``."""
    return F.regexp_extract(_col(c), r"\(([^()]*)\)[^(]*$", 1)


def normalize_header(c: ColumnLike) -> Column:
    """Header text trimmed, lower-cased, inner white space collapsed to one space."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), r"\s+", " "))


def map_area_to_site(area: ColumnLike, mapping: dict[str, str]) -> Column:
    """Site of a trading area from a literal map (keys compared upper-cased and trimmed); an
    unmapped area passes through as itself. For mapping tables, join instead (plans.burn)."""
    key = norm_key(area)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k.strip().upper()), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, key), key) if mapping else key


def classify_series(name: ColumnLike, rules: list[tuple[str, str]], default: str = "N/A") -> Column:
    """Site of a series from ordered ``(pattern, site)`` rules: the first pattern occurring in the
    name, ignoring case, wins. For rule tables, use the equi-join matcher (operators.matching)."""
    upper = F.upper(_col(name))
    out = None
    for pattern, site in rules:
        cond = upper.contains(pattern.upper())
        out = F.when(cond, F.lit(site)) if out is None else out.when(cond, F.lit(site))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def site_from_unit(unit: ColumnLike, prefixes: list[str]) -> Column:
    """Leading site code of a unit name (the longest matching prefix), upper-cased; NULL if none."""
    upper = F.upper(_col(unit))
    out = None
    for code in sorted(prefixes, key=len, reverse=True):
        cond = upper.startswith(code.upper())
        out = F.when(cond, F.lit(code.upper())) if out is None else out.when(cond, F.lit(code.upper()))
    return F.lit(None).cast("string") if out is None else out
