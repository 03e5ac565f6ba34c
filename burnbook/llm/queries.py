"""The operators applied to the landed ``documents``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnbook.llm.byte_tokens import decode_tokens, encode_texts
from burnbook.llm.collocations import collocations
from burnbook.llm.decontamination import benchmark_hits
from burnbook.llm.license_notices import license_notices
from burnbook.llm.line_templates import drop_recurring_lines
from burnbook.llm.near_duplicates import near_duplicates as near_duplicate_documents
from burnbook.llm.packing import packed_sequences
from burnbook.llm.passages import shared_passages
from burnbook.llm.quality_votes import score_quality
from burnbook.llm.shards import balanced_shards, text_links
from burnbook.llm.storage import run_path
from burnbook.llm.warc import archived_pages, write_archive


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicate_documents(_table(spark, sf_dir, "documents"))


def voted_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text measures, the rules' votes and the verdict."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    scored = score_quality(_table(spark, sf_dir, "documents"))
    return scored.select(*first, *[c for c in scored.columns if c not in first])


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words and benchmark items it shares with the test sets."""
    hits = benchmark_hits(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the licence notices found in it."""
    found = license_notices(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
                        F.array_join("exact_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score", "notices")


def token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed training sequences."""
    return packed_sequences(_table(spark, sf_dir, "documents"))


def line_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_dropped_lines", "text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every long passage that a document shares with an earlier one, and where it stands in both."""
    return shared_passages(_table(spark, sf_dir, "documents"))


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads back what each record holds or refers to."""
    path = run_path(spark, "archive")
    write_archive(_table(spark, sf_dir, "pages"), path)
    return archived_pages(spark, path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard, of eight with nearly equal bytes; equal texts stay together."""
    docs = _table(spark, sf_dir, "documents")
    placed = balanced_shards(docs, text_links(docs))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of byte-level tokens, and digests of the tokens and of the text they decode to."""
    rows = decode_tokens(encode_texts(_table(spark, sf_dir, "documents")))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, the phrases whose words stand together far more often than apart."""
    return collocations(_table(spark, sf_dir, "documents"))
