"""Benchmark passages in training texts: a broadcast set of test windows, scanned in every text.

A window is ten consecutive words of a benchmark item, or the whole item if it is shorter. The
windows' hashes are broadcast in blocks of bounded size, one scan for each block, with the findings
written in between, so only one block is in memory at a time. A text's windows that hit a hash are verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnbook.llm.storage import stored
from burnbook.llm.words import WordHashes, plain_words, window_hashes

WINDOW = 10
# Windows in one broadcast: at about 300 bytes each in a worker, 300,000 take some 90 MB.
BLOCK_WINDOWS = 300_000

_COUNTS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = plain_words(text)
            length = min(WINDOW, len(words))
            found = {b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)} if words else ()
            yield pa.RecordBatch.from_pydict({"words": pa.array(list(found), pa.binary()),
                                              "item": pa.array([item] * len(found), pa.string())})


class WindowScan:
    """Finds the windows of one block in texts."""

    def __init__(self, windows: dict[bytes, list[str]]):
        self.windows, self.hashes, by_length = windows, WordHashes(), {}
        for words in windows:
            parts = words.split(b" ")
            by_length.setdefault(len(parts), []).append(window_hashes(self.hashes.of(parts), len(parts))[0])
        self.by_length = {n: np.unique(np.array(h, np.uint64)) for n, h in by_length.items()}

    def __call__(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged (start, end) word spans inside windows, and the items they belong to."""
        values, starts, items = self.hashes.of(words), [], set()
        for length, known in self.by_length.items():
            found = window_hashes(values, length)
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            for start in np.flatnonzero(known[at] == found).tolist():
                owners = self.windows.get(b" ".join(words[start:start + length]))
                if owners is not None:
                    starts.append((start, start + length))
                    items.update(owners)
        return merged(starts), items


def merged(spans: list) -> list[tuple[int, int]]:
    """The union of half-open spans, in order."""
    out = []
    for start, end in sorted(tuple(s) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(windows: DataFrame) -> Iterator[dict[bytes, list[str]]]:
    """The windows with their items, a bounded block at a time; at least one, maybe empty, block."""
    total = windows.count()
    count = max(1, -(-total // BLOCK_WINDOWS))
    for k in range(count):
        block: dict[bytes, list[str]] = {}
        rows = windows.where(F.expr(f"pmod(xxhash64(words, item), {count})") == k) if count > 1 else windows
        for words, item in rows.collect():
            block.setdefault(bytes(words), []).extend([item] if item is not None else [])
        yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated``; all else stays.

    Words are runs of letters and digits, A-Z lowered. ``spans`` lists the word ranges that lie in
    benchmark windows, ``n_hit`` their length, ``items`` the sorted ids of the items found. Null and
    empty texts and items have no words and match nothing; an item without an id hits but isn't
    named. Columns of ``docs`` with these names are replaced. Repeated rows give repeated rows.
    """
    items = benchmark.select(F.col(item_column).cast("string"), F.col(text_column))
    windows = stored(items.mapInArrow(_windows, "words binary, item string").distinct(), "windows")
    added = ("n_words", "n_hit", "spans", "items", "contaminated")
    found = docs.drop(*added)
    spark = docs.sparkSession
    shared = None
    for k, block in enumerate(_blocks(windows)):
        if shared is not None:
            found = stored(found, "scanned")
            shared.destroy()
        shared = spark.sparkContext.broadcast(block)
        found = _scanned(found, text_column, shared, first=k == 0)
    return found.withColumns({
        "n_hit": F.expr("aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])"),
        "items": F.array_sort("items")}).withColumn("contaminated", F.col("n_hit") > 0)


def _scanned(docs: DataFrame, text_column: str, shared, first: bool) -> DataFrame:
    """Adds one block's findings to those in ``spans`` and ``items``."""
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "spans", "items")]
    schema = T.StructType(fields + _COUNTS.fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowScan(shared.value)
        for batch in batches:
            counts, spans, items = [], [], []
            for row, text in enumerate(batch.column(text_column)):
                words = plain_words(text.as_py())
                ranges, owners = windows(words)
                if not first:
                    ranges = merged(ranges + batch.column("spans")[row].as_py())
                    owners |= set(batch.column("items")[row].as_py())
                counts.append(len(words))
                spans.append([list(r) for r in ranges])
                items.append(sorted(owners))
            kept = batch.select([f.name for f in fields])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                 pa.array(items, pa.list_(pa.string()))], [*kept.schema.names, "n_words", "spans", "items"])

    return docs.mapInArrow(scan, schema)
