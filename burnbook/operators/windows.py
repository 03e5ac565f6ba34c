"""Order-dependent operators over per-site (or per-series) time order.

Every window here is partitioned by a site or series key and ordered explicitly by time; none
is global. A site-hour table has one row per site and hour, so a partition holds at most the
hours of the span (about 8,800 a year) however many sites or how much data there is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], order: str = "datetime"):
    return Window.partitionBy(*keys).orderBy(order)


def add_lags(df: DataFrame, keys: Sequence[str], col: str, lags: Sequence[int] = (1, 24),
             prefix: str = "gas_lag_", order: str = "datetime") -> DataFrame:
    """``col`` 1 and 24 rows earlier per key (rows, not hours: lags slip across gaps)."""
    w = _w(keys, order)
    return df.withColumns({f"{prefix}{n}": F.lag(col, n).over(w) for n in lags})


def trailing_mean(df: DataFrame, keys: Sequence[str], col: str, n: int = 24,
                  name: str = "gas_roll_24", order: str = "datetime") -> DataFrame:
    """Mean of the ``n`` previous rows, current excluded; NULL unless all ``n`` are present."""
    w = _w(keys, order).rowsBetween(-n, -1)
    return df.withColumn(name, F.when(F.count(col).over(w) == n, F.avg(col).over(w)))


def forward_fill(col: str, keys: Sequence[str], order: str = "datetime") -> Column:
    """The latest non-NULL value at or before each row, within its key."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(col, ignorenulls=True).over(w)


def fill_gaps(df: DataFrame, keys: Sequence[str], col: str, flag: str | None = None,
              order: str = "datetime") -> DataFrame:
    """Forward fill, then backward fill, within each key; values never cross keys."""
    ahead = _w(keys, order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.col(col), forward_fill(col, keys, order), F.first(col, ignorenulls=True).over(ahead))
    if flag:
        df = df.withColumn(flag, F.col(col).isNull())
    return df.withColumn(col, filled)


def impute_group_median(df: DataFrame, keys: Sequence[str], col: str, flag: str | None = None,
                        train: Column | None = None) -> DataFrame:
    """Fills gaps with the group's exact median (mean of the middle two for an even count).

    With ``train`` (a boolean column) the median comes only from those rows, so held-out rows
    never inform it. The median is a window aggregate over the group, so it reuses the
    partitioning of any other window on the same keys instead of adding a join.
    """
    source = F.col(col) if train is None else F.when(train, F.col(col))
    median = F.median(source).over(Window.partitionBy(*keys))
    if flag:
        df = df.withColumn(flag, F.col(col).isNull())
    return df.withColumn(col, F.coalesce(F.col(col), median))


def dedup(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) by an explicit order."""
    cols = list(order) if keep == "first" else [c.desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def find_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    include_first: bool = True) -> DataFrame:
    """All rows of a repeated key, or only the surplus ones."""
    w = Window.partitionBy(*keys)
    rows = df.withColumn("copies", F.count("*").over(w)).filter(F.col("copies") > 1)
    if include_first:
        return rows
    ranked = rows.withColumn("_rn", F.row_number().over(w.orderBy(*order)))
    return ranked.filter(F.col("_rn") > 1).drop("_rn")


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per key after a sort, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group limit before the
    shuffle, so only k rows per key and input partition are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def history_tail(df: DataFrame, keys: Sequence[str], before, n: int = 48, rank: str = "rank") -> DataFrame:
    """The ``n`` latest rows per key strictly before an instant; rank 1 is the latest."""
    rows = df.filter(F.col("datetime") < F.lit(before).cast("timestamp_ntz"))
    return top_k(rows, keys, [F.desc("datetime")], n, rank)
