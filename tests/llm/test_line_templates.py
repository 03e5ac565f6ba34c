"""Recurring lines go from all documents but the first; everything else stays."""

from __future__ import annotations

import collections
import random
import re

import pytest

from burnbook.llm.line_templates import LEAST_DOCUMENTS, LEAST_FIXED, LEAST_SHARES, LONG_LINE, drop_recurring_lines
from tests.llm.texts import documents, odd_texts, prose


def test_templates_with_variable_fields(spark):
    own = {i: " ".join(prose(i, 14)) for i in range(100, 100 + LEAST_DOCUMENTS + 5)}
    texts = {i: f"Page {i} of 80 printed on day {i * 7}\n{line}\n\nAll rights stay with the author of this page"
             for i, line in own.items()}
    few = {50 + i: "This line is in too few documents\nOk." for i in range(LEAST_DOCUMENTS - 1)}
    repeats = {40: "\n".join(["The very same line again and again"] * 50)}
    odd = odd_texts()
    rows = {r["doc_id"]: r for r in drop_recurring_lines(documents(spark, texts | few | repeats | odd)).collect()}
    first, *rest = sorted(texts)
    assert rows[first]["text"] == texts[first] and rows[first]["n_dropped_lines"] == 0
    assert all((rows[i]["text"], rows[i]["n_dropped_lines"]) == (own[i] + "\n", 2) for i in rest)
    assert all(rows[i]["text"] == t for i, t in (few | repeats | odd).items())
    assert rows[first]["bucket"] == 3


@pytest.mark.parametrize("size", [40, 4000])
def test_one_template_at_two_corpus_sizes(spark, size):
    names, cities = prose(1, 100), prose(2, 100)
    texts = {i: f"This article was written by {names[i % 100]} from {cities[i // 100 + i % 7]} for our daily readers"
             for i in range(size)}
    rows = drop_recurring_lines(documents(spark, texts)).where("n_dropped_lines = 0").collect()
    assert [r["doc_id"] for r in rows] == [0]


def plainly(texts: dict[int, str]) -> dict[int, str]:
    """The texts without recurring lines, by comparing all lines in one place."""
    holders, places, leaves = (collections.defaultdict(set) for _ in range(3))
    for i, text in texts.items():
        for line in text.split("\n"):
            words = tuple("<*>" if re.search("[0-9]", w) else w for w in line.split())
            if any(re.search("[a-z]", w) for w in words):
                leaf = len(words), words[:3]
                holders[words].add(i)
                leaves[leaf].add(i)
                for place in enumerate(words):
                    places[leaf, place].add((i, words))
    found = collections.defaultdict(set)
    for words, ids in holders.items():
        leaf = len(words), words[:3]
        if len(words) >= LONG_LINE and len(ids) > 1 and sum(w != "<*>" for w in words) >= LEAST_FIXED * len(words):
            found["whole", words].add(words)
        for least in LEAST_SHARES:
            held = {p: len(places[leaf, p]) for p in enumerate(words)}
            fixed = tuple(p for p, n in held.items() if n >= LEAST_DOCUMENTS and n / len(leaves[leaf]) >= least)
            if len(fixed) >= LEAST_FIXED * len(words):
                found[leaf, fixed].add(words)
    gone, patterns = set(), set()
    for (kind, _), lines in found.items():
        ids = set().union(*(holders[words] for words in lines))
        if kind == "whole" or len(ids) >= LEAST_DOCUMENTS:
            dropped = {(i, words) for words in lines for i in holders[words] if i != min(ids)}
            gone |= dropped
            patterns |= dropped if kind != "whole" else set()
    masked = lambda line: tuple("<*>" if re.search("[0-9]", w) else w for w in line.split())
    without = lambda i, lines: "\n".join(x for x in texts[i].split("\n") if (i, masked(x)) not in lines)
    return {i: without(i, gone if without(i, gone).strip() else patterns) for i in texts}


def test_lines_match_a_plain_search(spark):
    rng = random.Random(3)
    long = [" ".join(prose(i, 60)) for i in range(8)] + [" ".join(map(str, range(60)))]
    short = ["home", "read more", "page 7", "}", "12", "--- ---", "seldom seen"]
    names = prose(99, 30)
    texts = {}
    for i in range(150):
        lines = rng.sample(short[:-1], 3) + [f"written by {rng.choice(names)} for all of our {rng.choice(names[:3])} readers"]
        lines += [rng.choice(long)] * (i % 9 == 0) + ["seldom seen"] * (i % 30 == 0) + [" ".join(prose(1000 + i, 45))]
        texts[i] = "\n".join(rng.sample(lines, len(lines)))
    copies = {200: texts[5], 201: long[0], 202: long[0] + "\n" + "home", 203: long[0] + "\n\nand more"}
    rows = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(spark, texts | copies)).collect()}
    assert rows == plainly(texts | copies)
    assert [rows.pop(i) for i in (201, 202, 203)] == [long[0], long[0], "\nand more"]
    del rows[200]
    assert sum("home" in t.split("\n") for t in rows.values()) == 1
    assert all(sum(x in t for t in rows.values()) <= 1 for x in long[:-1])
    assert all(rows[i].count("}") == texts[i].count("}") for i in texts)


def test_empty_table_and_repeated_rows(spark):
    assert drop_recurring_lines(documents(spark, {1: "a"}).limit(0)).count() == 0
    twice = documents(spark, {1: "a b c d"})
    assert drop_recurring_lines(twice.union(twice)).count() == 2
