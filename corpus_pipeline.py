"""From raw documents to training sequences: five stages, each working on all that the last one kept.

``run`` writes every stage's result as Parquet and starts the next stage from the files, so a stage
that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnbook.llm.decontamination import benchmark_hits
from burnbook.llm.line_templates import drop_recurring_lines
from burnbook.llm.near_duplicates import near_duplicates
from burnbook.llm.packing import packed_sequences
from burnbook.llm.quality_votes import score_quality
from burnbook.llm.storage import stored
from burnbook.operators.joins import broadcast_if_small


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ids are in ``rejected``; rows without an id stay."""
    rejected = stored(rejected.select(F.col("doc_id")).distinct(), "rejected")
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that the quality rules find to be junk or too short to judge."""
    return _without(docs, score_quality(docs).where("not kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that recur across documents; ``n_chars`` follows the text. No document goes."""
    cleaned = drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_dropped_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        cleaned = cleaned.withColumn("n_chars", changed.otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by a key of their own, as ids may repeat (a file that landed twice) or be missing.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, "_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = stored(kept.select("first._row"), "kept")
    return rows.join(broadcast_if_small(kept), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that contain a passage of a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of what is left into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality", keep_good),
    ("recurring lines", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
