"""Comparing a Spark result with a DuckDB result as multisets of rows, doubles with tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

INPUT_TABLES = (
    "area_sites", "site_limits", "series_rules", "gas_trades", "trade_positions",
    "position_quantities", "loadshape_profile", "availability_cells", "market_payloads",
)


def data_dir(name: str) -> str:
    """A folder of landed test tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duckdb_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (dt.datetime, dt.date)):
        v = v.item()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def compare(spark_df, con, sql: str, columns=None) -> list[str]:
    """Differences between a Spark DataFrame and a SQL result (empty when they agree)."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {g} != sql {w}")
            if len(problems) > 5:
                break
    return problems
