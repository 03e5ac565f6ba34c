"""The stored history: refreshes rebuild what changed, versions can be compared."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnbook.plans import availability, history, history_store, market
from burnbook.plans.history_store import compare_days, compare_versions, open_version, read_version, refresh
from burnbook.sources.warehouse import Sources
from frames import data_dir


def rows_of(df):
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    return sorted(map(str, df.select(*rounded).collect()))


@pytest.fixture(scope="module")
def inputs(spark):
    src = Sources(spark, data_dir("odd"))
    last = src.loadshape_profile.agg(F.max("begtime")).first()[0]
    return src, last


def test_refreshes_rebuild_only_what_changed(spark, inputs, tmp_path, monkeypatch):
    src, last = inputs
    root = str(tmp_path / "store")
    cut = F.lit(last - dt.timedelta(days=3)).cast("timestamp_ntz")
    first = refresh(Sources(spark, src.source_dir, {"loadshape_profile": src.loadshape_profile.where(F.col("begtime") < cut)}), root)
    assert first.rebuilt == sorted(first.months)

    # A refresh that stops before its version is written leaves the last version in place.
    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(history_store, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh(src, root)
    assert open_version(spark, root) == first
    second = refresh(src, root, "these files")
    assert rows_of(read_version(spark, root, second)) == rows_of(history.site_history_hourly(src))
    early = f"{last - dt.timedelta(days=5):%Y-%m}"
    assert set(second.rebuilt) == {m for m in second.months if m >= early} and second.rebuilt
    assert all(first.months[m] == second.months[m] for m in first.months.keys() - set(second.rebuilt))

    # A corrected booking bears on its gas day alone.
    day = src.position_quantities.where("posstatus").agg(F.max("begtime")).first()[0]
    energy = F.when(F.to_date("begtime") == F.lit(day.date()), F.col("energy") + 5).otherwise(F.col("energy"))
    third = refresh(Sources(spark, src.source_dir, {"position_quantities": src.position_quantities.withColumn("energy", energy)}), root)
    assert set(third.rebuilt) <= {f"{day:%Y-%m}", f"{day + dt.timedelta(days=1):%Y-%m}"}
    found = compare_versions(spark, root, second.number, third.number)
    assert rows_of(found) == rows_of(compare_days(*[read_version(spark, root, v) for v in (second, third)]))
    assert {r["gas_day"] for r in found.collect()} <= {day.date()}

    # Equal input files are not even read; equal rows rebuild nothing.
    digests = third.digests
    monkeypatch.setattr(history_store, "input_digests", lambda _: digests)
    fourth = refresh(src, root, "other files")
    assert fourth.rebuilt == [] and fourth.months == third.months
    monkeypatch.setattr(history_store, "input_digests", stop)
    assert refresh(src, root, "other files") == fourth

    # Without meter rows every month is withdrawn.
    monkeypatch.setattr(history_store, "input_digests", lambda _: {**digests, history_store.METERS: {}})
    none = refresh(src, root)
    assert not none.months and read_version(spark, root, none).count() == 0
    assert {r["change"] for r in compare_versions(spark, root, fourth.number, none.number).collect()} == {"removed"}


def test_compared_days(spark):
    def table(rows):
        return spark.createDataFrame(rows, "site string, gas_day date, daily_gas_burn_MMBtu double, daily_site_gen_mw double")
    day = dt.date(2024, 3, 1)
    old = table([("A", day, 10.0, 5.0), ("A", day, 10.0, 5.0), ("B", day, None, 1e9), ("C", day, 1.0, 1.0), ("E", day, 1.0, None)])
    new = table([("A", day, 10.0, 5.0), ("B", day, None, 1e9 + 100), ("D", day, 1.0, 1.0), ("E", day, 1.0, 0.0)])
    found = {r["site"]: (r["change"], r["earlier_hours"], r["later_hours"]) for r in compare_days(old, new).collect()}
    # B moved by less than a millionth of its value.
    assert found == {"A": ("changed", 2, 1), "C": ("removed", 1, None), "D": ("added", None, 1), "E": ("changed", 1, 1)}
    assert {r["site"]: r["change"] for r in compare_days(new, old).collect()} == {"A": "changed", "C": "added", "D": "removed", "E": "changed"}
    assert compare_days(old, old).count() == 0


def test_availability_is_decoded_once(spark, inputs, tmp_path, monkeypatch):
    src, _ = inputs
    decoded = []
    whole = availability.decode_unit_cells
    monkeypatch.setattr(availability, "decode_unit_cells", lambda *a: decoded.append(1) or whole(*a))
    assert refresh(src, str(tmp_path / "store")).months
    assert len(decoded) == 1


def test_payloads_are_parsed_once_a_feed(spark, inputs, tmp_path, monkeypatch):
    src, _ = inputs
    parsed = []
    whole = market.payload_records
    monkeypatch.setattr(market, "payload_records", lambda payloads: parsed.append(1) or whole(payloads))
    assert refresh(src, str(tmp_path / "store")).months
    assert len(parsed) == 2
