"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from burnbook.session import shared_folder


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder, removed when the application ends."""
    folder = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.

    Later steps start from the files, so a lost executor costs a reread and not a recomputation,
    and a table that several branches use is computed once. An aggregate that is joined back on its
    key is stored too: Spark can split a join's hot keys only if no aggregation runs in its tasks.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
