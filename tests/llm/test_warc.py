"""Pages written to web archives and read back."""

from __future__ import annotations

import hashlib
import io

import pytest

from burnbook.llm.warc import archived_pages, read_archive, records, write_archive


@pytest.fixture
def archive(spark, tmp_path):
    long_text = "ä page " * 40
    pages = {1: None, 2: "", 3: "short", 4: "short", 7: long_text, 5: long_text, 9: long_text, 6: "x" * 99, 8: "x" * 99,
             10: "WARC/1.1\r\n\r\n" * 30, 11: "y" * 3_000_000}
    rows = [(i, t, None if i == 3 else f"http://a.example/{i}\r\nX-Fake: 1", 1) for i, t in pages.items()]
    path = f"file://{tmp_path}/archive"
    write_archive(spark.createDataFrame(rows, "page_id long, html string, url string, record_type int"), path)
    return pages, path


def test_round_trip(spark, archive):
    pages, path = archive
    found = {r["page_id"]: tuple(r)[1:] for r in archived_pages(spark, path).collect()}
    assert found == {
        i: (len(b), hashlib.sha256(b).hexdigest(), *(("revisit", 5) if i in (7, 9) else ("response", None)))
        for i, b in ((i, (t or "").encode()) for i, t in pages.items())}


def test_conditions_reach_the_scan(spark, archive):
    _, path = archive
    revisits = read_archive(spark, path).where("record_type = 'revisit' and payload_bytes > 0")
    assert revisits.count() == 2
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert "record_type" not in plan.partition("Filter (")[2].partition("\n")[0]
    assert read_archive(spark, path, payload=False).where("payload is not null").count() == 0


def test_foreign_records():
    """A made-up archive with a plain resource record and one that isn't wanted."""
    text = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
            b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")
    found = list(records(io.BytesIO(text), [("WARC-Type", {"resource"})], payload=True))
    assert [r["payload"] for r in found] == [b"hello"]


def test_empty_table(spark, tmp_path):
    path = f"file://{tmp_path}/none"
    write_archive(spark.createDataFrame([], "page_id long, html string, url string"), path)
    assert archived_pages(spark, path).count() == 0
