"""Spark session settings the engine relies on, and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Wall-clock stamps are parsed and formatted in UTC so that no zone rule (daylight saving)
# shifts them; adaptive execution re-plans joins and shuffle sizes from runtime statistics,
# broadcasting a side only when its measured size is under the threshold and splitting
# skewed shuffle partitions of sort-merge joins.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "burnbook", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the engine needs to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Meter days unfold to 24 rows after the shuffle: a task that reads more holds gigabytes.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    # Sheets and payloads shrink up to a hundredfold in files, so file sizes say little about the work in them:
    # small files are split further and dealt out in more, smaller tasks.
    spark.conf.set("spark.sql.files.openCostInBytes", "256k")
    spark.conf.set("spark.sql.files.minPartitionNum", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables (``spark.checkpoint.dir``).

    Jobs that must write output without being given a path put it below this folder, so every
    executor and a restarted driver see the same files.
    """
    folder = spark.sparkContext._jsc.sc().getCheckpointDir()
    if folder.isDefined():
        return folder.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set: give the job an output path or set the session's "
        "checkpoint folder to a shared location"
    )


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext._jsc.sc().getCheckpointDir().isDefined())


def materialize(df):
    """Computes a table once for reuse by several branches of a plan (see materialize_small)."""
    return materialize_small(df)


def materialize_small(df):
    """Computes a small derived table once for reuse by several branches of a plan.

    With a checkpoint folder the rows are written there (lineage cut, survives executor loss);
    without one they are cached in executor memory.
    """
    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark).rstrip('/')}/burnbook/{name}/{uuid.uuid4().hex}"
