"""Market and weather feeds: landed vendor payloads to hourly measures.

Each payload is one feed (``forecast`` or ``actual``) and month, its body a JSON array of hourly
records keyed ``<place> (<SERIES>)`` with numbers as text. The body is parsed JVM-side
(``from_json`` to ``array<map<string,string>>``) and exploded with its position, which is the
record number used to break ties. Measures are computed inside each record with higher-order
array functions, so parsing and cleaning need no shuffle at all.

Stamps are hour-ending (``0:00:00`` closes the previous day) and are moved back one hour to
hour-beginning. Keys are trimmed, so keys differing only by padding are one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnbook import config
from burnbook.functions.expressions import last_parenthesised, parse_timestamp, to_hour_beginning, to_number

RECORDS_SCHEMA = "array<map<string,string>>"
STAMP_KEY = "DATETIME"

FORECAST_MEASURES = (
    "load_forecast", "net_load_forecast", "wind_forecast", "temperature_forecast",
    "wind_speed_forecast", "total_offline_forecast", "offline_ng_forecast", "offline_coal_forecast",
)
ACTUAL_MEASURES = (
    "load_actual", "net_load_actual", "wind_actual", "temperature_actual", "wind_speed_actual",
    "total_outages",
)


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per payload and record: ``payload_id, feed, period_start, fetched_at, record_no,
    stamp, entries`` where ``entries`` holds the record's non-stamp keys, trimmed and unique."""
    # A payload body is parsed in one task; spreading the payloads over the cluster's cores
    # first lets them parse in parallel (an explicit count, which adaptive execution keeps).
    spread = payloads.repartition(max(1, payloads.sparkSession.sparkContext.defaultParallelism))
    recs = spread.select(
        "payload_id", "feed", "period_start", "fetched_at",
        F.posexplode(F.from_json("body", RECORDS_SCHEMA)).alias("record_no", "rec"))
    pairs = F.map_entries("rec")
    stamp = F.element_at(F.transform(F.filter(pairs, lambda e: F.trim(e["key"]) == STAMP_KEY),
                                     lambda e: e["value"]), 1)
    keys = F.array_distinct(F.transform(F.filter(pairs, lambda e: F.trim(e["key"]) != STAMP_KEY),
                                        lambda e: F.trim(e["key"])))
    # Keys that become equal once trimmed are one key; its value is the greatest non-NULL one.
    entries = F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.array_max(F.transform(F.filter(pairs, lambda e: F.trim(e["key"]) == k),
                                lambda e: e["value"])).alias("value")))
    return recs.select("payload_id", "feed", "period_start", "fetched_at", "record_no",
                       F.when(F.col("rec").isNotNull(), stamp).alias("stamp"),
                       F.coalesce(entries, F.array()).alias("entries"))


def market_feed_records(payloads: DataFrame) -> DataFrame:
    """One row per payload, record and series key, values as text (JSON null as NULL)."""
    return (payload_records(payloads)
            .select("payload_id", "feed", "fetched_at", "record_no", "stamp",
                    F.explode("entries").alias("e"))
            .select("payload_id", "feed", "fetched_at", "record_no", "stamp",
                    F.col("e.key").alias("series_key"), F.col("e.value").alias("value")))


def _values(token: str) -> Column:
    """Numbers of the record's keys whose series (last parentheses) is exactly ``token``."""
    return F.transform(F.filter("entries", lambda e: last_parenthesised(e["key"]) == token),
                       lambda e: to_number(e["value"]))


def _one(token: str) -> Column:
    return F.array_max(_values(token))


def _sum(token: str) -> Column:
    return F.aggregate(_values(token), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def _count(token: str) -> Column:
    return F.size(F.filter(_values(token), lambda x: x.isNotNull()))


def _mean(token: str) -> Column:
    return F.try_divide(_sum(token), _count(token).cast("double"))


def feed_stamp(stamp: str | Column = "stamp") -> Column:
    """Record stamp ``M/d/yyyy H:mm:ss`` (hour-ending) moved to hour-beginning."""
    return to_hour_beginning(parse_timestamp(stamp, [config.FEED_STAMP_FORMAT]))


def market_forecast_hourly(payloads: DataFrame, tokens: dict = config.FORECAST_TOKENS) -> DataFrame:
    """Forecast records as eight hourly measures (see :func:`forecast_records`)."""
    return forecast_records(payloads, tokens).drop("fetched_at")


def market_actual_hourly(payloads: DataFrame, tokens: dict = config.ACTUAL_TOKENS) -> DataFrame:
    """Actual records as six hourly measures (see :func:`actual_records`)."""
    return actual_records(payloads, tokens).drop("fetched_at")


def forecast_records(payloads: DataFrame, tokens: dict = config.FORECAST_TOKENS) -> DataFrame:
    """Forecast records as eight hourly measures; records with a bad stamp keep a NULL datetime.

    Wind is the sum over zones (0 when every zone is missing); temperature and wind speed are
    means over stations; total offline is gas plus coal, NULL if either is.
    """
    recs = payload_records(payloads.filter(F.col("feed") == "forecast"))
    ng, coal = _one(tokens["offline_ng"]), _one(tokens["offline_coal"])
    return recs.select(
        "payload_id", "record_no", "fetched_at", feed_stamp().alias("datetime"),
        _one(tokens["load"]).alias("load_forecast"),
        _one(tokens["net_load"]).alias("net_load_forecast"),
        _sum(tokens["wind"]).alias("wind_forecast"),
        _mean(tokens["temperature"]).alias("temperature_forecast"),
        _mean(tokens["wind_speed"]).alias("wind_speed_forecast"),
        (ng + coal).alias("total_offline_forecast"),
        ng.alias("offline_ng_forecast"), coal.alias("offline_coal_forecast"))


def actual_records(payloads: DataFrame, tokens: dict = config.ACTUAL_TOKENS) -> DataFrame:
    """Actual records as six hourly measures; records whose stamp does not parse are dropped.

    ``load_actual`` and ``net_load_actual`` are the vendor's bid-close day-ahead forecasts, kept
    under these names. Wind is blanked when the zones sum to 0, temperature when the stations
    sum to 0 (so -5, 0, 5 is blanked), both when every input is missing.
    """
    recs = (payload_records(payloads.filter(F.col("feed") == "actual"))
            .withColumn("datetime", feed_stamp()).filter(F.col("datetime").isNotNull()))
    wind_sum, temp_sum = _sum(tokens["wind"]), _sum(tokens["temperature"])
    return recs.select(
        "payload_id", "record_no", "fetched_at", "datetime",
        _one(tokens["load"]).alias("load_actual"),
        _one(tokens["net_load"]).alias("net_load_actual"),
        F.when(wind_sum != 0, wind_sum).alias("wind_actual"),
        F.when(temp_sum != 0, _mean(tokens["temperature"])).alias("temperature_actual"),
        _mean(tokens["wind_speed"]).alias("wind_speed_actual"),
        (_one(tokens["offline_ng"]) + _one(tokens["offline_coal"])).alias("total_outages"))


def latest_per_hour(measures: DataFrame, columns) -> DataFrame:
    """One row per datetime: the record with the latest fetched_at, then payload_id, then
    record_no. An aggregation (partial, then final) rather than a window, so each hour's copies
    are combined map-side before the shuffle."""
    ordered = measures.filter(F.col("datetime").isNotNull())
    pick = F.max_by(F.struct(*columns), F.struct("fetched_at", "payload_id", "record_no"))
    return ordered.groupBy("datetime").agg(pick.alias("_r")).select("datetime", *[F.col(f"_r.{c}").alias(c) for c in columns])


def feed_hours(payloads: DataFrame) -> DataFrame:
    """Both feeds' records with a stamp: ``feed, datetime, payload_id, record_no, fetched_at``."""
    keep = ["payload_id", "record_no", "datetime", "fetched_at"]
    fc = forecast_records(payloads).select(*keep, F.lit("forecast").alias("feed"))
    ac = actual_records(payloads).select(*keep, F.lit("actual").alias("feed"))
    return fc.unionByName(ac).filter(F.col("datetime").isNotNull())


def feed_hourly_latest(payloads: DataFrame) -> DataFrame:
    """Which record supplies each feed hour, and how many records claimed that hour."""
    pick = F.max_by(F.struct("payload_id", "record_no"), F.struct("fetched_at", "payload_id", "record_no"))
    return (feed_hours(payloads).groupBy("feed", "datetime")
            .agg(pick.alias("_r"), F.count("*").alias("copies"))
            .select("feed", "datetime", "_r.payload_id", "_r.record_no", "copies"))


def duplicate_feed_hours(payloads: DataFrame, surplus_only: bool = False) -> DataFrame:
    """Every record of a repeated feed hour; ``is_last`` marks the copy that is kept."""
    key = Window.partitionBy("feed", "datetime")
    order = key.orderBy(F.desc("fetched_at"), F.desc("payload_id"), F.desc("record_no"))
    rows = (feed_hours(payloads)
            .withColumn("copies", F.count("*").over(key))
            .filter(F.col("copies") > 1)
            .withColumn("is_last", F.row_number().over(order) == 1))
    if surplus_only:
        rows = rows.filter(~F.col("is_last"))
    return rows.select("feed", "datetime", "payload_id", "record_no", "copies", "is_last")


def feed_schema_drift(payloads: DataFrame) -> DataFrame:
    """Series keys seen per feed and month, with how often they came empty."""
    records = market_feed_records(payloads).join(payloads.select("payload_id", "period_start"), "payload_id")
    return (records.groupBy("feed", "period_start", "series_key")
            .agg(F.countDistinct("payload_id").alias("payloads"),
                 F.count("*").alias("records"),
                 F.count_if(F.col("value").isNull() | (F.trim("value") == "")).alias("empty_values")))
