"""Lands feed payloads incrementally: each newly arrived payload file is parsed once.

Monthly feed payloads arrive over time (a month may be fetched again later). This Structured
Streaming job watches a folder of landed payload files (Parquet with the ``market_payloads``
columns), parses each micro-batch into hourly forecast and actual records, and writes them to a
records table partitioned by feed and batch. Re-running a batch overwrites exactly its own
partition, so a restart after a failure never duplicates records. The hourly feed tables are
then one aggregation away: :func:`latest_forecast_from` and :func:`latest_actual_from` pick the
latest record per hour across everything landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnbook.plans import market

PAYLOAD_SCHEMA = ("payload_id bigint, feed string, period_start timestamp_ntz, fetched_at timestamp_ntz, "
                  "body string")


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fc = market.forecast_records(batch).withColumn("feed", F.lit("forecast"))
        ac = market.actual_records(batch).withColumn("feed", F.lit("actual"))
        for rows in (fc, ac):
            (rows.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("feed", "batch_id").parquet(f"{target}/{'forecast' if rows is fc else 'actual'}"))
    return write


def land_feed_payloads(spark: SparkSession, landing_dir: str, target: str, checkpoint: str,
                       available_now: bool = True):
    """Starts the landing stream; with ``available_now`` it processes what is there and stops."""
    stream = spark.readStream.schema(PAYLOAD_SCHEMA).parquet(landing_dir)
    writer = (stream.writeStream.foreachBatch(_write_batch(target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_forecast_from(spark: SparkSession, target: str) -> DataFrame:
    """One forecast row per hour from all landed records."""
    rows = spark.read.parquet(f"{target}/forecast")
    return market.latest_per_hour(rows, market.FORECAST_MEASURES)


def latest_actual_from(spark: SparkSession, target: str) -> DataFrame:
    """One actual row per hour from all landed records."""
    rows = spark.read.parquet(f"{target}/actual")
    return market.latest_per_hour(rows, market.ACTUAL_MEASURES)
