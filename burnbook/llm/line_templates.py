"""Recurring lines across documents, found by their template rather than their exact text.

As in log parsing, a line first descends a tree of fixed depth: by its number of words, then by its
leading words, with words that hold a digit read as variable. Lines in one leaf share a template where
the same word recurs at the same place; a place without a recurring word is a variable field. What counts
as recurring is a share of the leaf's documents, so the values of a field stay variable however many
documents hold them. As a leaf may hold one template or many, a line is tried with several shares. A
template that occurs in many documents is boilerplate: its lines go from every document but the first.
A long line needs no generalising: two documents that share it, numbers aside, are enough.

Only hashes are grouped and shuffled, and each count is aggregated before the shuffle, so a leaf of any
size is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnbook.llm.storage import stored
from burnbook.operators.joins import broadcast_if_small

LEADING_WORDS = 3
# Documents that must hold a template, and a word at its place, for it to recur.
LEAST_DOCUMENTS = 10
# Shares of a leaf's documents that must hold a word at its place; each gives a line one template.
LEAST_SHARES = (0.0, 0.01, 0.1, 0.5)
# Share of a template's places that must hold a fixed word; the rest are variable fields.
LEAST_FIXED = 0.7
# Words of a line from which on two documents are enough, if that share of its words is free of digits.
LONG_LINE = 40
# A word with a letter and no digit.
PLAIN_WORD = r"(?<![^ \t-\r])[^\p{L}0-9 \t-\r]*+\p{L}[^0-9 \t-\r]*+(?![^ \t-\r])"


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a plain word: document, line number, words, their number and leaf."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = lines.where(F.col("words").rlike(PLAIN_WORD))
    lines = lines.withColumn("words", F.array_remove(F.split("words", r"[ \t-\r]+"), ""))
    masked = [F.when(F.get("words", F.lit(i)).rlike("[0-9]"), "<*>").otherwise(F.get("words", F.lit(i)))
              for i in range(LEADING_WORDS)]
    return lines.withColumns({"n_words": F.size("words"), "leaf": F.xxhash64(F.size("words"), *masked)})


def recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, line, template, whole, n_docs, first_doc) of every line whose template recurs, lines from 0.

    ``whole`` marks templates that are one long line rather than a pattern of many.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    leaves = _lines(docs).select("leaf", "n_words", "id").distinct().groupBy("leaf", "n_words").agg(F.count("*").alias("of"))
    least = F.when(F.col("n_words") >= LONG_LINE, 2).otherwise(LEAST_DOCUMENTS)
    leaves = leaves.where(F.col("of") >= least).select("leaf", "of")
    leaves = broadcast_if_small(stored(leaves, "leaves"))
    keys = F.expr("transform(words, (w, i) -> xxhash64(leaf, i, if(w rlike '[0-9]', '<*>', w)))")
    plain = F.size(F.filter("words", lambda w: ~w.rlike("[0-9]")))
    long = F.when(F.col("n_words") >= LONG_LINE, plain >= LEAST_FIXED * F.col("n_words")).otherwise(False)
    lines = _lines(docs).join(leaves, "leaf").select("id", "line", "leaf", "of", long.alias("long"), keys.alias("places"))
    lines = stored(lines.withColumn("text_key", F.xxhash64("leaf", "places")), "lines")

    # Equal lines are handled once, weighted by their documents.
    same = [F.first("places").alias("places"), F.max("of").alias("of"), F.max("long").alias("long")]
    texts = stored(lines.groupBy("text_key", "id").agg(*same).groupBy("text_key").agg(*same, F.count("*").alias("n")), "texts")
    places = texts.select("text_key", "n", "of", F.explode("places").alias("place"))
    fixed = places.groupBy("place").agg(F.sum("n").alias("n"), F.max("of").alias("of")).where(
        F.col("n") >= LEAST_DOCUMENTS).select("place", (F.col("n") / F.col("of")).alias("share"))
    templates = places.select("text_key", "place").join(fixed, "place").groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("place", "share"))).alias("fixed"))
    enough = LEAST_FIXED * F.size("places")
    with_share = [F.expr(f"transform(filter(fixed, f -> f.share >= {least}D), f -> f.place)") for least in LEAST_SHARES]
    tried = F.array_distinct(F.array(*[F.when(F.size(c) >= enough, F.xxhash64(c)) for c in with_share]))
    templates = texts.select("text_key", "places").join(templates, "text_key").select(
        "text_key", F.explode(F.array_compact(tried)).alias("template"), F.lit(False).alias("whole"))
    whole = texts.where("long and n > 1").select("text_key", F.col("text_key").alias("template"), F.lit(True).alias("whole"))
    templates = stored(templates.union(whole), "templates")
    found = stored(lines.select("id", "line", "text_key").join(templates, "text_key").drop("text_key"), "found")
    recurring = found.groupBy("template", "whole", "id").agg(F.lit(1).alias("one")).groupBy("template", "whole").agg(
        F.count("*").alias("n_docs"), F.min("id").alias("first_doc"))
    recurring = recurring.where(F.col("whole") | (F.col("n_docs") >= LEAST_DOCUMENTS))
    return found.join(stored(recurring, "recurring"), ["template", "whole"])


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the lines of recurring templates removed, and ``n_dropped_lines`` added.

    A template recurs if ten documents or more hold it, a line of 40 words or more if two do; the document
    with the smallest id keeps its lines. A document that would have nothing left is a copy, a matter for
    near-duplicate removal, and keeps its long lines. Lines without a plain word, such as braces, rules
    and rows of numbers, are never judged. All other lines stay as they are and in order. Null and empty
    texts stay so. Rows without an id are passed through, and repeated rows lose the same lines. Other
    columns are carried along; an existing ``n_dropped_lines`` is replaced.
    """
    found = recurring_lines(docs, id_column, text_column).where("id <> first_doc")
    found = found.groupBy("id", "line").agg(F.min("whole").alias("whole"))
    dropped = found.groupBy(F.col("id").alias("_id")).agg(
        F.collect_list("line").alias("_dropped"), F.collect_list(F.when(~F.col("whole"), F.col("line"))).alias("_patterns"))
    # The dropped lines grow with the corpus: a merge join at every size, with one plan to measure.
    joined = docs.join(dropped.hint("merge"), F.col(id_column) == F.col("_id"), "left").drop("_id")
    without = lambda gone: F.filter(F.split(F.col(text_column), "\n"), lambda x, i: ~F.array_contains(gone, i))
    copy = ~F.exists(without("_dropped"), lambda line: line.rlike(r"[^ \t-\r]"))
    joined = joined.withColumn("_dropped", F.when(copy, F.col("_patterns")).otherwise(F.col("_dropped")))
    some = F.coalesce(F.size("_dropped") > 0, F.lit(False))
    text = F.when(some, F.array_join(without("_dropped"), "\n")).otherwise(F.col(text_column))
    count = F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long")
    return joined.withColumns({text_column: text, "n_dropped_lines": count}).drop("_dropped", "_patterns")
