"""Shards: even sizes, gapless slots, linked documents together."""

from __future__ import annotations

import collections
import zlib

from burnbook.llm.shards import balanced_shards, text_links
from tests.llm.texts import documents, odd_texts, prose


def test_even_shards_that_keep_groups(spark):
    texts = odd_texts() | {100 + i: " ".join(prose(i % 150, 30)) for i in range(600)}
    texts |= {1000 + i: "the same text in a third of all documents " * 4 for i in range(300)}
    docs = documents(spark, texts)
    rows = balanced_shards(docs, text_links(docs)).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(map(str, texts))
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    sizes, slots, places = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[texts[r["doc_id"]]].add(r["shard"])
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) - 1 for p in places.values()) <= 7


def test_labels_keep_tight_groups_with_loose_links_between_them_together(spark):
    docs = documents(spark, {i: " ".join(prose(i, 30)) for i in range(600)})
    inside = [(a, b) for b in range(600) for a in range(b - b % 6, b)]
    links = spark.createDataFrame([*inside, *((i, i + 1) for i in range(5, 599, 6))], "a long, b long")
    places = collections.defaultdict(set)
    for r in balanced_shards(docs, links).collect():
        places[r["doc_id"] // 6].add(r["shard"])
    assert len(places) == 100 and sum(len(p) - 1 for p in places.values()) <= 7


def test_empty_table(spark):
    docs = documents(spark, {1: "a"}).limit(0)
    assert balanced_shards(docs, text_links(docs)).count() == 0
