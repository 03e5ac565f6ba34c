"""Text measures against direct counts, and the verdict on clear cases."""

from __future__ import annotations

import collections
import re

import pytest

from burnbook.llm.quality_votes import rule_votes, score_quality
from tests.llm.texts import documents, odd_texts, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


@pytest.fixture(scope="module")
def texts():
    good = {100 + i: " ".join(prose(i, 80)).capitalize() + "." for i in range(60)}
    symbols = {200 + i: " ".join(w + "&&&" for w in prose(i, 60)) for i in range(8)}
    shouts = {300 + i: " ".join(w.upper() + "!!" for w in prose(i, 60)) for i in range(8)}
    cycle = " ".join(prose(7, 12))
    return odd_texts() | good | symbols | shouts | {
        400: "\n".join([cycle] * 6), 401: "a b c d e f a b c d e f g a b c d e", 402: " ".join(prose(9, 20_000)),
        403: "x\n\nx\n \nx\ny\n"}


def test_measures_and_verdicts(spark, texts):
    rows = score_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == counts(
            texts[row["doc_id"]])
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert kept == {i for i in texts if i and 100 <= i < 200} | {402}


@pytest.mark.parametrize("disliked", ["capitals", "symbols", "long words"])
def test_clean_source_that_one_rule_dislikes(spark, disliked):
    change = {"capitals": str.upper, "symbols": lambda w: w, "long words": lambda w: w * 4}[disliked]
    good = {100 + i: " ".join(prose(i, 80)) for i in range(160)}
    source = {300 + i: " ".join(map(change, prose(1000 + i, 80))) for i in range(20)}
    if disliked == "symbols":
        source = {i: f"{text} {'#' * 40}" for i, text in source.items()}
    junk = {400 + i: " ".join(w + "&&&" for w in prose(2000 + i, 60)) for i in range(10)}
    junk |= {500 + i: " ".join(w.upper() + "!!" for w in prose(3000 + i, 60)) for i in range(10)}
    rows = score_quality(documents(spark, good | source | junk)).collect()
    votes = {tuple(r[v] for v in rule_votes()) for r in rows if r["doc_id"] in source}
    assert all(v.count(-1) == 1 for v in votes)
    assert {r["doc_id"] for r in rows if r["kept"]} == set(good | source)


def test_empty_table(spark):
    assert score_quality(documents(spark, {1: "a"}).limit(0)).count() == 0
