"""A ledger of burn per site and gas day that stays current while bookings arrive.

Quantity lines are read as a stream of landed files. Spark keeps the running sums as the state of one
aggregation, saved with the stream's progress, so a restart goes on where the last run stopped and counts
no line twice. There is no watermark: a correction is taken up however late it comes, and the state holds
one row for each site and gas day. Every batch writes the whole ledger as a new version, and readers take
the newest finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burnbook.plans import burn

LEDGER_SCHEMA = ("site string, gas_day date, booked_MMBtu double, corrected_MMBtu double, corrections bigint, "
                 "burn_MMBtu double")


def ledger(lines: DataFrame) -> DataFrame:
    """Booked and corrected burn per site and gas day; a line stamped after midnight is a correction."""
    late = F.col("begtime") > F.date_trunc("day", "begtime")
    energy = F.coalesce("energy", F.lit(0.0))
    sums = lines.groupBy("site", "gas_day").agg(
        F.sum(F.when(late, 0.0).otherwise(energy)).alias("booked_MMBtu"),
        F.sum(F.when(late, energy).otherwise(0.0)).alias("corrected_MMBtu"),
        F.count_if(late).alias("corrections"))
    return sums.withColumn("burn_MMBtu", F.col("booked_MMBtu") + F.col("corrected_MMBtu"))


def keep_ledger(trades: DataFrame, positions: DataFrame, quantities: DataFrame, area_sites: DataFrame,
                target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the stream over ``quantities``; with ``available_now`` it takes what is there and stops."""
    def write(rows: DataFrame, batch: int) -> None:
        # A batch that is repeated after a failure replaces its own version.
        rows.write.mode("overwrite").parquet(f"{target}/{batch:012d}")

    lines = burn.counting_lines(trades, positions, quantities, area_sites)
    writer = ledger(lines).writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version of the ledger; no rows before the first."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    versions = sorted(f.getPath().getParent().toString() for f in found or [])
    return spark.read.schema(LEDGER_SCHEMA).parquet(versions[-1]) if versions else spark.createDataFrame([], LEDGER_SCHEMA)
