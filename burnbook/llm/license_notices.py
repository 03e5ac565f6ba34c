"""Short licence notices in texts, found despite small edits.

A notice with at most k edits contains at least one of k + 1 pieces unchanged (pigeonhole). Exact
search for the pieces finds the places, and bounded-error matching by the ``regex`` library verifies
a stretch around each place and reports the span and the number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnbook.llm.words import plain_words

# Notices whose exact words always count, with their labels.
EXACT = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices that are also searched with edits, with their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}
# One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10


def pieces(notice: str, edits: int) -> list[tuple[str, int]]:
    """``notice`` cut in ``edits + 1`` pieces of about equal length, with their positions."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(notice[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False)]


class NoticeSearch:
    """All notices in a line of space-separated lower-case words."""

    def __init__(self, notices: dict[str, str]):
        self.patterns, places = [], {}
        for number, (notice, label) in enumerate(notices.items()):
            edits = len(notice) // CHARACTERS_PER_EDIT
            pattern = regex.compile(rf"(?e)(?:{regex.escape(notice)}){{e<={edits}}}")
            self.patterns.append((notice, label, edits, pattern))
            for piece, at in pieces(notice, edits):
                places.setdefault(piece, []).append((number, at))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in places.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()

    def __call__(self, line: str) -> list[tuple[str, int, int, float]]:
        """(label, start, end, similarity) of each notice, without overlaps of one notice."""
        windows: dict[int, list[list[int]]] = {}
        for last, (length, uses) in self.seeds.iter(line):
            for number, at in uses:
                notice, _, edits, _ = self.patterns[number]
                start = max(0, last + 1 - length - at - edits)
                end = last + 1 - length - at + len(notice) + edits
                spans = windows.setdefault(number, [])
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
        found = []
        for number, spans in windows.items():
            notice, label, _, pattern = self.patterns[number]
            for start, end in spans:
                for match in pattern.finditer(line, start, min(end, len(line))):
                    found.append((label, *match.span(), 1 - sum(match.fuzzy_counts) / len(notice)))
        return sorted(found)


def exact_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(word position, label) of every place where an exact notice stands."""
    line, found = b" " + b" ".join(words) + b" ", []
    for notice, label in EXACT.items():
        sought, at, word, counted = f" {notice} ".encode(), -1, 0, 0
        while (at := line.find(sought, at + 1)) >= 0:
            word, counted = word + line.count(b" ", counted, at), at
            found.append((word, label))
    return sorted(found)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = NoticeSearch(NOTICES)
    for batch in batches:
        rows = []
        for text in batch.column(1):
            words = plain_words(text.as_py())
            exact = exact_places(words)
            near = search(b" ".join(words).decode("utf-8", "replace"))
            base = sorted({label for _, label in exact})
            rows.append({
                "n_words": len(words), "n_exact": len(exact),
                "first_word": exact[0][0] if exact else None, "last_word": exact[-1][0] if exact else None,
                "exact_labels": base, "labels": sorted({*base, *(n[0] for n in near)}),
                "notices": [{"label": n[0], "start": n[1], "end": n[2], "similarity": n[3]} for n in near],
                "score": 1.0 if exact else max((n[3] for n in near), default=0.0)})
        found = pa.Table.from_pylist(rows, _SCHEMA).to_batches()
        if found:
            yield pa.RecordBatch.from_arrays([batch.column(0), *found[0].columns], ["id", *_SCHEMA.names])


_SCHEMA = pa.schema([
    ("n_words", pa.int64()), ("n_exact", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("exact_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("similarity", pa.float64())]))), ("score", pa.float64())])


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the licence notices in its whole text.

    ``n_exact``, ``first_word``, ``last_word`` and ``exact_labels`` describe exact notices by word
    position. ``notices`` lists the spans found with edits, in characters of the text's words joined
    by spaces; ``labels`` unites both, and ``score`` is the best similarity, 0 without a notice. Null
    and empty texts have no words. Repeated rows and null ids are kept; other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = docs.mapInArrow(_scanned, f"""
        id {docs.schema['id'].dataType.simpleString()}, n_words bigint, n_exact bigint, first_word bigint,
        last_word bigint, exact_labels array<string>, labels array<string>,
        notices array<struct<label: string, start: int, end: int, similarity: double>>, score double""")
    return found.withColumnRenamed("id", id_column)
