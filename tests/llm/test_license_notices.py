"""Licence notices: exact places against a direct search, and notices with edits."""

from __future__ import annotations

from burnbook.llm.license_notices import EXACT, NOTICES, NoticeSearch, license_notices, pieces
from burnbook.llm.words import plain_words
from tests.llm.texts import documents, odd_texts, prose


def expected(text):
    words, found = [w.decode() for w in plain_words(text)], []
    for notice, label in EXACT.items():
        sought = notice.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(sought)] == sought]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), sorted({x for _, x in found})


def test_exact_and_edited_notices(spark):
    texts = odd_texts() | {
        10: "Released UNDER the MIT-License. CC BY-NC 4.0, under the MIT license", 11: "under the mitt license",
        12: "Apache Licence, Version 2.0", 13: "Underthe mit license", 14: "the licence of the house",
        15: " ".join(prose(1, 20_000)) + " GNU General Public License, version 3"}
    rows = {r["doc_id"]: r for r in license_notices(documents(spark, texts)).collect()}
    for i, text in texts.items():
        r = rows[i]
        assert (r["n_words"], r["n_exact"], r["first_word"], r["last_word"], r["exact_labels"]) == expected(text)
        assert set(r["exact_labels"]) <= set(r["labels"]) and 0 <= r["score"] <= 1
    assert [rows[i]["labels"] for i in (11, 12, 13, 14, 15)] == [["mit"], ["apache-2"], ["mit"], [], ["gpl-3"]]
    assert 0.9 < rows[12]["score"] < 1


def test_every_allowed_edit_is_found():
    search = NoticeSearch(NOTICES)
    notice = "apache license version 2"
    for at in range(len(notice)):
        label, start, end, similarity = search(f"xx {notice[:at]}#{notice[at + 1:]} yy")[0]
        assert label == "apache-2" and similarity > 0.9 and start <= 4 and end >= 3 + len(notice) - 1


def test_notices_side_by_side_are_all_found():
    found = NoticeSearch(NOTICES)("under the mitt license under the mit license")
    assert [(label, start, end) for label, start, end, _ in found] == [("mit", 0, 22), ("mit", 23, 44)]


def test_pieces_make_up_the_notice():
    assert "".join(p for p, _ in pieces("under the mit license", 2)) == "under the mit license"


def test_empty_table(spark):
    assert license_notices(documents(spark, {1: "a"}).limit(0)).count() == 0
