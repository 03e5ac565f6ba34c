"""Planted passages are found in every document that repeats them, edits included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from burnbook.llm.passages import _packed, chains, recurring, shared_passages
from burnbook.llm.words import WordHashes
from tests.llm.texts import documents, odd_texts, prose


def test_planted_passages(spark):
    passage = prose(1, 55)
    edited = passage[:20] + ["changed"] + passage[21:38] + ["two", "more"] + passage[38:]
    texts = odd_texts() | {
        10: " ".join(prose(2, 90) + passage + prose(3, 30)), 11: " ".join(passage),
        12: " ".join(prose(4, 200) + edited + prose(5, 7)), 13: " ".join(prose(6, 300)),
        14: " ".join(prose(7, 100) + passage[:25] + prose(8, 100)), 15: " ".join(prose(9, 60) * 2),
        16: " ".join(prose(10, 20_000) + [w.upper() for w in passage])}
    rows = shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["source_doc_id"]) for r in rows} == {(11, 10), (12, 10), (16, 10)}
    found = {r["doc_id"]: r for r in rows}
    exact = found[11]
    assert (exact["start_word"], exact["end_word"], exact["source_start"], exact["source_end"], exact["identity"]) == (
        0, 55, 90, 145, 1.0)
    assert found[12]["identity"] > 0.9 and found[12]["end_word"] - found[12]["start_word"] >= 50


def test_common_passage_gives_one_link_each(spark):
    passage = " ".join(prose(20, 60))
    texts = {i: passage + " " + " ".join(prose(100 + i, 20)) for i in range(60)}
    assert shared_passages(documents(spark, texts)).count() == 59


def test_passage_whose_parts_stand_in_earlier_documents(spark):
    passage = prose(30, 60)
    parts = {1: passage[:30], 2: passage[30:], 3: passage, 4: passage}
    texts = {i: " ".join(prose(200 + i, 50) + part + prose(300 + i, 50)) for i, part in parts.items()}
    rows = shared_passages(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["source_doc_id"], r["end_word"] - r["start_word"]) for r in rows] == [(4, 3, 60)]


def test_recall_of_edited_passages(spark):
    """Passages of 60, 45 and 60 words with 6, 4 and 12 words changed: down to the least identity."""
    texts, n = {}, 300
    for i in range(n):
        passage, rng = prose(10_000 + i, 60), random.Random(i)
        for k, (length, places) in enumerate([(60, range(i % 10, 60, 10)), (45, rng.sample(range(45), 4)),
                                              (60, rng.sample(range(60), 12))]):
            edited = [f"new{j}" if j in places else w for j, w in enumerate(passage[:length])]
            texts[1000 * (k + 1) + i] = " ".join(prose(20_000 + 1000 * k + i, 30) + edited + prose(30_000 + 1000 * k + i, 30))
        texts[i] = " ".join(passage)
    found = {r["doc_id"] for r in shared_passages(documents(spark, texts)).collect()}
    for k, least in ((1, 1.0), (2, 0.95), (3, 0.9)):
        assert len([i for i in found if i // 1000 == k]) >= least * n


def test_repeated_row_is_not_its_own_source(spark):
    text, other = (" ".join(prose(seed, 80)) for seed in (40, 41))
    docs = documents(spark, {1: text, 2: other, 3: text})
    rows = shared_passages(docs.union(docs).union(docs)).collect()
    assert {(r["doc_id"], r["source_doc_id"]) for r in rows} == {(3, 1)}


def test_texts_that_repeat_one_line_make_few_passages(spark):
    line = " ".join(prose(50, 9))
    rows = shared_passages(documents(spark, {i: "\n".join([line] * (10 + i)) for i in range(5)})).collect()
    assert {(r["doc_id"], r["source_doc_id"]) for r in rows} >= {(i, 0) for i in range(1, 5)} and len(rows) <= 8


def test_links_equal_a_direct_search():
    """Each later holder of a run is joined with the first and the previous one, in blocks of any size."""
    rng = np.random.default_rng(1)
    seed, doc = rng.integers(0, 40, 300).astype(np.uint64), rng.integers(0, 30, 300)
    at = np.arange(300)
    expected = set()
    for s in set(seed.tolist()):
        holders = sorted(set(doc[seed == s].tolist()))
        places = {d: at[(seed == s) & (doc == d)].tolist() for d in holders}
        for k, d in enumerate(holders[1:], 1):
            expected |= {(i, places[e][j % len(places[e])]) for j, i in enumerate(places[d])
                         for e in (holders[0], holders[k - 1])}
    own, source = recurring(seed, doc, at)
    assert set(zip(own.tolist(), source.tolist(), strict=True)) == expected and len(own) == len(expected)
    inner, _ = recurring(seed, doc, at, inner=True)
    last = {s: doc[seed == s].max() for s in set(seed.tolist())}
    assert set(inner.tolist()) == {i for i, _ in expected if doc[i] != last[seed[i]]}


def test_blocks_with_one_common_passage_spread_their_links():
    passage, hashes = prose(60, 50), WordHashes()
    ranges = set()
    for block in range(20):
        words = [hashes.of(prose(1000 + 4 * block + i, 30) + passage) for i in range(4)]
        packed = _packed(pa.array(range(4 * block, 4 * block + 4)), words, 40).to_pylist()
        ranges |= {row["range"] for row in packed if row["links"]}
    assert len(ranges) >= 10


def test_chains_follow_both_orders():
    assert chains([0, 10, 20, 30, 500], [100, 110, 5, 130, 140]) == [[0, 1, 3]]
    assert chains([], []) == []


def test_empty_table(spark):
    assert shared_passages(documents(spark, {1: "a"}).limit(0)).count() == 0
