"""Near-duplicates against all pairs compared directly."""

from __future__ import annotations

import itertools

from burnbook.llm.components import connected_components
from burnbook.llm.near_duplicates import least_matches, near_duplicates
from tests.llm.texts import documents, odd_texts, prose


def shingle_set(text):
    words = [w for w in (text or "").encode().lower().split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = {i: shingle_set(t) for i, t in texts.items() if i is not None}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if both and 100 * both >= 75 * either and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_groups_match_all_pairs(spark):
    texts = odd_texts() | {7: "a row without an id"}
    base = prose(1, 120)
    for n in range(90):  # a crowd of copies with edits, some of them too far from one another
        words = list(base)
        for k in range(n % 7):
            words[(n * 13 + k * 29) % len(words)] = f"edit{n}{k}"
        texts[100 + n] = " ".join(words)
    texts |= {10: " ".join(prose(2, 30_000)), 11: " ".join(prose(2, 30_000)).upper(), 12: " ".join(prose(3, 4))}
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows if r["doc_id"] is not None} == expected(texts)
    lone = [r for r in rows if r["doc_id"] is None]
    assert [(r["component_id"], r["kept"]) for r in lone] == [(None, True)]


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(documents(spark, {1: "a"}).limit(0)).count() == 0
    twice = documents(spark, {1: "a b c d e f"})
    assert near_duplicates(twice.union(twice)).count() == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_a_pair_at_the_threshold_is_not_pruned():
    assert all(0 < least < 0.75 * n for n, least in zip((32, 64, 96, 128), least_matches(0.75), strict=True))
