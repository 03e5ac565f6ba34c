"""Properties of the history table: sites are independent, keys unique, burn conserved."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from burnbook import jobs
from burnbook.plans import generation
from burnbook.sources.warehouse import INPUT_TABLES, read_table
from frames import data_dir


def test_changing_one_site_never_changes_another(spark, tmp_path):
    folder = data_dir("sf0.001")
    profile = read_table(spark, folder, "loadshape_profile")
    sites = generation.series_site_assignment(profile, read_table(spark, folder, "series_rules"))
    victim = sorted(r.site for r in sites.select("site").distinct().collect() if r.site != "N/A")[0]
    drop = sites.filter(F.col("site") == victim).select("loadshape")
    changed = str(tmp_path / "changed")
    for name in INPUT_TABLES:
        df = read_table(spark, folder, name)
        if name == "loadshape_profile":
            df = df.join(drop, "loadshape", "left_anti")
        df.write.parquet(f"{changed}/{name}.parquet")
    key = lambda r: (r.site, r.datetime)
    before = {key(r): r for r in jobs.history_frame(spark, folder).filter(F.col("site") != victim).collect()}
    after = {key(r): r for r in jobs.history_frame(spark, changed).collect()}
    assert victim not in {k[0] for k in after}
    assert set(before) == set(after)
    for k, row in before.items():
        for a, b in zip(row, after[k]):
            assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12))


def test_history_keys_unique_and_hours_sum_to_daily_burn(spark):
    hist = jobs.history_frame(spark, data_dir("sf0.01"))
    assert hist.groupBy("site", "datetime").count().filter(F.col("count") > 1).count() == 0
    days = (hist.filter(F.col("daily_site_gen_mw") != 0)
            .groupBy("site", "gas_day")
            .agg(F.sum("hourly_gas_burn_MMBtu").alias("hours"), F.max("daily_gas_burn_MMBtu").alias("booked"))
            .filter(F.col("booked").isNotNull()).collect())
    assert days
    for d in days:
        assert math.isclose(d.hours, d.booked, rel_tol=1e-9, abs_tol=1e-6)
