"""Shards of even size that keep linked documents together: label propagation, then one even cut.

Every document starts with its own id as label. Each turn it takes the label most common among itself
and its neighbours, until nothing changes. Documents that end with one label form a group. All documents
stand in a line by group, groups in random order, and the line is cut in stretches of equal bytes. So a
group is parted only where a cut falls into it, and all but a few stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnbook.llm.storage import stored

# Labels settle in a few turns. Some links let two labels change places for ever, so there is an end.
TURNS = 20


def text_links(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Links (a, b) from every document to the smallest id with an equal text."""
    keyed = docs.select(F.col(id_column).alias("a"), F.sha2(F.col(text_column), 256).alias("key")).dropna()
    first = keyed.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.select("key", "b"), "first")
    return keyed.join(first, "key").where("a <> b").select("a", "b")


def propagated_labels(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links(a, b)``; of labels equally common around an id, the smallest wins."""
    links = links.dropna().where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    both = links.union(links.select("b", "a"))
    labels = stored(both.select(F.col("a").alias("id"), F.col("a").alias("label")).distinct(), "labels")
    for _ in range(TURNS):
        heard = both.join(labels.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "label")
        votes = heard.union(labels).groupBy("id", "label").agg(F.count("*").alias("n"))
        best = votes.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("n"), "label"))["label"].alias("next"))
        turned = stored(labels.join(stored(best, "best"), "id"), "turned")
        labels = turned.select("id", F.col("next").alias("label"))
        if turned.where("next <> label").isEmpty():
            break
    return labels


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and its ``slot`` there.

    ``size`` is the text's UTF-8 bytes plus one; null texts count as empty. Shards differ by about one
    document in bytes. Slots run from 0 without gaps. Links to unknown ids and missing ends are ignored.
    Repeated rows are placed each; rows without an id have no links. Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    # Documents without links are a group of their own: a missing label would gather them all under one key.
    line = placed.join(propagated_labels(links), "id", "left").withColumn("label", F.coalesce("label", "id"))
    order = ["mixed", "label", "id", "text_crc32"]
    line = line.withColumn("mixed", F.xxhash64("label")).repartitionByRange(*order)
    return _cut(stored(line.withColumn("part", F.spark_partition_id()), "line"), order, shards).withColumnRenamed("id", id_column)


def _cut(line: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Cuts the line, whose partitions follow each other in ``order``, in stretches of equal bytes."""
    total = line.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # One row for each partition of the line.
    parts = line.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("part").orderBy(*order)
    up_to = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) + F.col("bytes_before")
    middle = up_to - F.col("size") / 2
    line = line.join(F.broadcast(parts), "part").select(
        "id", "size", "text_crc32", (F.row_number().over(within) - 1 + F.col("rows_before")).alias("place"),
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"))
    line = stored(line, "line")
    starts = line.groupBy("shard").agg(F.min("place").alias("start"))
    return line.join(F.broadcast(starts), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
