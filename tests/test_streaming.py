"""The incremental feed landing gives the same hourly feed as parsing all payloads at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from burnbook.plans import history
from burnbook.sources.warehouse import read_table
from burnbook.streaming import feed_landing
from frames import data_dir


def test_landing_in_two_drops_matches_batch_parse(spark, tmp_path):
    payloads = read_table(spark, data_dir("sf0.001"), "market_payloads")
    landing, target, ck = (str(tmp_path / n) for n in ("landing", "records", "ckpt"))
    first_id = payloads.agg(F.min("payload_id")).first()[0]
    payloads.filter(F.col("payload_id") == first_id).write.parquet(f"{landing}/drop1")
    feed_landing.land_feed_payloads(spark, f"{landing}/*", target, ck).awaitTermination()
    payloads.filter(F.col("payload_id") != first_id).write.parquet(f"{landing}/drop2")
    feed_landing.land_feed_payloads(spark, f"{landing}/*", target, ck).awaitTermination()
    streamed = {r.datetime: r.asDict() for r in feed_landing.latest_forecast_from(spark, target).collect()}
    batch = {r.datetime: r.asDict() for r in history.latest_forecast(payloads).collect()}
    assert streamed == batch and len(batch) > 0
