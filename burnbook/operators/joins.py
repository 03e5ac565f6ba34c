"""Join helpers: broadcasting only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to every task. The tables checked
# here (one row per meter series, or per file and column header) have a few short columns, about
# 100 bytes a row, so the bound keeps a broadcast near 50 MB.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The planner's own estimate comes from file sizes before filters and aggregations and can be
    far off in either direction; counting the (small, derived) table settles it. Above the bound
    the join stays a shuffle join, which scales with the data.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
