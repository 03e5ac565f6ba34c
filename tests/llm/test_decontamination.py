"""Benchmark hits against a direct search for every window."""

from __future__ import annotations

import re

import pytest

from burnbook.llm import decontamination
from burnbook.llm.decontamination import benchmark_hits
from tests.llm.texts import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, sought in items:
        sought = words_of(sought)
        length = min(10, len(sought))
        windows = {tuple(sought[i:i + length]) for i in range(len(sought) - length + 1)} if sought else ()
        for i in range(len(words) - length + 1 if sought else 0):
            if tuple(words[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found), bool(hit)


@pytest.mark.parametrize("block", [300_000, 7])
def test_hits(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    passage, other = prose(1, 25), prose(2, 12)
    items = [(1, " ".join(passage)), (2, "Short item, two"), (3, None), (4, ""), (10, " ".join(other)), (10, " ".join(other)),
             (None, " ".join(prose(5, 11))), (5, " ".join(passage[5:20]))]
    texts = odd_texts() | {
        20: " ".join(prose(3, 40) + passage[3:17] + prose(4, 5)), 21: "-".join(passage).upper(),
        22: "a short ITEM... two!", 23: " ".join(passage[:9]), 24: " ".join(prose(8, 20_000) + other + passage),
        25: " ".join(prose(5, 11))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = benchmark_hits(documents(spark, texts), benchmark)
    # However many blocks there are, a plan holds one of them.
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    rows = hits.collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows} == {
        i: expected(t, items) for i, t in texts.items()}
    assert rows[0]["bucket"] == 3


def test_empty_tables(spark):
    docs = documents(spark, {1: "a b"})
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r["contaminated"] for r in benchmark_hits(docs, nothing).collect()] == [False]
    assert benchmark_hits(docs.limit(0), nothing).count() == 0
