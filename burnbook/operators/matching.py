"""Matching names against rule tables with equi-joins instead of pairwise comparisons.

A rule matches a name when its pattern occurs in the name (substring rules) or when the name
starts with it (prefix rules). Testing every name against every rule is a nested-loop join
whose cost is names x rules. Here each name is cut into its substrings (or prefixes) no longer
than the longest pattern, and those pieces are joined to the patterns on equality: a hash or
sort-merge join whose size grows with the names, not with names x rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _substrings(name: F.Column, max_len: int) -> F.Column:
    """All distinct substrings of ``name`` of length 1 .. max_len."""
    n = F.length(name)
    pieces = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda p: F.transform(
            F.sequence(F.lit(1), F.greatest(F.least(F.lit(max_len), n - p + 1), F.lit(1))),
            lambda k: F.substring(name, p, k)))
    return F.when(n > 0, F.array_distinct(F.flatten(pieces))).otherwise(F.array())


def _prefixes(name: F.Column, max_len: int) -> F.Column:
    """All prefixes of ``name`` of length 1 .. max_len."""
    n = F.least(F.length(name), F.lit(max_len))
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                     lambda k: F.substring(name, 1, k))).otherwise(F.array())


def first_rule_by_substring(names: DataFrame, name_col: str, rules: DataFrame, order_col: str,
                            pattern_col: str, value_col: str) -> DataFrame:
    """For each name, the rule with the lowest ``order_col`` whose pattern occurs in it.

    Comparison ignores case. Returns ``(name_col, order_col, value_col)`` for matched names only.
    """
    stats = rules.agg(
        F.max(F.length(pattern_col)).alias("max_len"),
        F.min(F.when(F.length(pattern_col) == 0, F.struct(order_col, value_col))).alias("empty"),
    ).first()
    max_len = int(stats["max_len"] or 0)
    keyed = rules.select(F.upper(pattern_col).alias("_piece"), order_col)
    found = None
    if max_len > 0:
        pieces = names.select(name_col, F.explode(_substrings(F.upper(name_col), max_len)).alias("_piece"))
        found = pieces.join(keyed, "_piece").select(name_col, order_col)
    if stats["empty"] is not None:
        # An empty pattern occurs in every name.
        everyone = names.select(name_col, F.lit(stats["empty"][0]).alias(order_col))
        found = everyone if found is None else found.unionByName(everyone)
    if found is None:
        return names.select(name_col, F.lit(None).cast("bigint").alias(order_col),
                            F.lit(None).cast("string").alias(value_col)).limit(0)
    # The winning rule number is a hash aggregate over a number; its value is joined back
    # (rule numbers are unique), rather than carrying text through a sort-based aggregate.
    first = found.groupBy(name_col).agg(F.min(order_col).alias(order_col))
    return first.join(rules.select(order_col, value_col), order_col).select(name_col, order_col, value_col)


def longest_prefix_code(names: DataFrame, name_col: str, codes: DataFrame, code_col: str) -> DataFrame:
    """For each name, the longest code it starts with, compared upper-cased.

    Returns ``(name_col, code_col)`` for matched names only.
    """
    max_len = int(codes.agg(F.max(F.length(code_col))).first()[0] or 0)
    if max_len == 0:
        return names.select(name_col, F.lit(None).cast("string").alias(code_col)).limit(0)
    keyed = (codes.select(F.upper(code_col).alias("_piece"), F.col(code_col)).distinct()
             .groupBy("_piece").agg(F.max(code_col).alias(code_col)))
    pieces = names.select(name_col, F.explode(_prefixes(F.upper(name_col), max_len)).alias("_piece"))
    # The longest matching prefix is found by its length (a hash aggregate over a number); the
    # code is then looked up by that prefix.
    longest = (pieces.join(keyed.select("_piece"), "_piece")
               .groupBy(name_col).agg(F.max(F.length("_piece")).alias("_len")))
    return (longest.withColumn("_piece", F.upper(F.substring(F.col(name_col), 1, F.col("_len"))))
            .join(keyed, "_piece").select(name_col, code_col))
