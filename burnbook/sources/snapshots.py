"""Snapshots: headed delimited text written with overwrite and read back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd"}


def write_snapshot(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV with a header, replacing any earlier snapshot at ``path``.

    Doubles are written in their shortest round-trip form, so reloading them is exact; NULLs
    are empty fields.
    """
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a snapshot back with an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**_OPTIONS, mode="FAILFAST").csv(path)
