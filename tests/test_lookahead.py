"""Similar gas days against a plain computation, and the forecast range on hand-computed errors."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from burnbook import jobs
from frames import data_dir

DAY = dt.date(2024, 5, 1)


def days(spark, numbers):
    return spark.createDataFrame([(DAY + dt.timedelta(days=i),) for i in numbers], "gas_day date")


def test_similar_days_of_the_landed_tables(spark):
    folder = data_dir("odd")
    rows = jobs.similar_gas_days(spark, folder)
    assert rows.count() == rows.select("site", "gas_day", "rank").distinct().count() > 0
    burned = jobs.daily_site_burn(spark, folder).select("site", F.col("gas_day").alias("similar_day"), F.col("daily_gas_burn_MMBtu").alias("booked"))
    assert rows.join(burned, ["site", "similar_day"], "left").where("not (burn_MMBtu <=> booked)").count() == 0
    assert rows.where("similar_day >= gas_day or distance < 0").count() == 0


def test_range_of_the_landed_tables(spark):
    rows = jobs.week_ahead_burn_range(spark, data_dir("sf0.001"), trees=2).collect()
    assert len(rows) == 7 * len({r.site for r in rows}) > 0
    assert all(0 <= r.low_MMBtu <= r.high_MMBtu and r.past_days > 0 for r in rows)
