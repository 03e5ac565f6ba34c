"""Ingest of availability files: workbooks and CSV sheets to long cells, CSV sets by header.

Sheets drift in header order, case and spacing, so they are landed as long cells
``(source_file, sheet, row_no, col_no, name, value, modified_at)`` whose schema never changes;
all typing happens later in Spark. Files are read by the executors: Spark lists them and spreads them by
size, and a pandas function opens each one and yields its cells row by row. A workbook (an ``.xlsx`` is
zipped XML) is parsed as a stream, so its size doesn't matter; only its shared texts stay, compressed.
"""

from __future__ import annotations

import csv
import io
import json
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnbook.operators.reshape import union_drifting
from burnbook.shipping import ship_by_value

CELL_SCHEMA = ("source_file string, sheet string, row_no bigint, col_no int, name string, value string, "
               "modified_at timestamp_ntz")
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref.upper()).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Characters that XML can't hold are written as _xHHHH_, and so is an underscore that begins such a text.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _text(node) -> str:
    """Text of a string item or inline string: its own and that of its formatted runs, no reading aids."""
    parts = [t.text or "" for child in node for t in ([child] if child.tag == f"{_MAIN}t" else
                                                      child.iterfind(f"{_MAIN}t") if child.tag == f"{_MAIN}r" else ())]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def _elements(file: BinaryIO, parent: str, child: str) -> Iterator[ET.Element]:
    """The finished ``child`` elements of ``parent``, each forgotten after its turn."""
    holder = None
    for event, node in ET.iterparse(file, events=("start", "end")):
        if event == "start" and node.tag == f"{_MAIN}{parent}":
            holder = node
        elif event == "end" and node.tag == f"{_MAIN}{child}":
            yield node
            holder.clear()


class SharedTexts:
    """A workbook's shared texts, kept as compressed blocks; the last block used stays open."""

    BLOCK = 4096

    def __init__(self, texts: Iterator[str]):
        self.blocks, self.open = [], (-1, [])
        while block := list(islice(texts, self.BLOCK)):
            self.blocks.append(zlib.compress(json.dumps(block).encode(), 1))

    def __getitem__(self, number: int) -> str:
        block, place = divmod(number, self.BLOCK)
        if self.open[0] != block:
            self.open = (block, json.loads(zlib.decompress(self.blocks[block])))
        return self.open[1][place]


SheetRow = tuple[str | None, int, dict[int, str | None]]


def workbook_rows(file: BinaryIO) -> Iterator[SheetRow]:
    """``(sheet, row_no, {col_no: value})`` of every row of a workbook, as it is parsed."""
    with zipfile.ZipFile(file) as z:
        names = set(z.namelist())
        shared = None
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = SharedTexts(map(_text, _elements(part, "sst", "si")))
        rels = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG}Relationship")}
        for sheet in ET.fromstring(z.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
            target = rels.get(sheet.get(f"{_REL}id"), "")
            path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            if path not in names:
                continue
            row_no = -1
            with z.open(path) as part:
                for row in _elements(part, "sheetData", "row"):
                    # Rows and cells may leave out their place: then they follow the one before.
                    row_no = int(row.get("r", row_no + 2)) - 1
                    col, cells = -1, {}
                    for c in row.iterfind(f"{_MAIN}c"):
                        col = _column_index(c.get("r")) if c.get("r") else col + 1
                        kind, v = c.get("t"), c.find(f"{_MAIN}v")
                        if kind == "inlineStr":
                            inline = c.find(f"{_MAIN}is")
                            cells[col] = None if inline is None else _text(inline)
                        elif v is None:
                            cells[col] = None
                        else:
                            cells[col] = shared[int(v.text)] if kind == "s" else v.text
                    yield sheet.get("name"), row_no, cells


def csv_rows(file: BinaryIO) -> Iterator[SheetRow]:
    """``(None, row_no, {col_no: value})`` of every row of a CSV file (empty fields as NULL)."""
    lines = io.TextIOWrapper(file, encoding="utf-8-sig", errors="replace", newline="")
    for r, fields in enumerate(csv.reader(lines)):
        yield None, r, {c: v if v != "" else None for c, v in enumerate(fields)}


BATCH_CELLS = 50_000


def _cells(rows: Iterator[SheetRow]) -> Iterator[tuple]:
    """The rows' cells with their column's header. Cells that a row lacks below a header have no value."""
    headers: dict[int, str | None] = {}
    current = object()
    for sheet, r, cells in rows:
        if sheet != current:
            current, headers = sheet, {}
        if r == 0:
            headers = cells
        for c, value in (dict.fromkeys(headers) | cells).items():
            yield sheet, r, c, None if r == 0 else headers.get(c), value


def _decode(root: str):
    columns = ["source_file", "sheet", "row_no", "col_no", "name", "value", "modified_at"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for path, modified in zip(batch["path"], batch["modificationTime"]):
                below = path.split(f"{base.rstrip('/')}/", 1)
                relative = below[1] if len(below) == 2 else path
                at = pd.Timestamp(modified)
                at = at.tz_localize(None) if at.tzinfo else at
                # One file given by its own path may lie elsewhere.
                where, name = (store, f"{base.rstrip('/')}/{relative}") if len(below) == 2 else fs.FileSystem.from_uri(path)
                with where.open_input_file(name) as file:
                    cells = _cells(csv_rows(file) if path.lower().endswith(".csv") else workbook_rows(file))
                    while some := list(islice(cells, BATCH_CELLS)):
                        yield pd.DataFrame([(relative, *cell, at) for cell in some], columns=columns)
    return run


def _listing(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .load(root))


def read_sheet_cells(spark: SparkSession, root: str, glob: str = "*.{xlsx,csv}") -> DataFrame:
    """Every cell of every workbook and CSV file below ``root`` as long cells.

    ``source_file`` is the path relative to ``root``; ``modified_at`` the file's modification time.
    Lock files (``~$`` names) are read like any other file and can be filtered downstream.
    """
    files = _listing(spark, root, glob).select("path", "modificationTime")
    return files.mapInPandas(_decode(root), CELL_SCHEMA)


def is_lock_file() -> Column:
    """Spreadsheet programs keep a file beside each open workbook; its name begins with ``~$``."""
    return F.regexp_extract("path", r"[^/]*$", 0).startswith("~$")


def import_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every filled cell of every workbook below ``root``: its place, its text as written and its column's header.

    Lock files are left out. Empty cells, and those with an empty text, give no row.
    """
    files = _listing(spark, root, "*.xlsx").select("path", "modificationTime").filter(~is_lock_file())
    cells = files.mapInPandas(_decode(root), CELL_SCHEMA).where("value <> ''")
    return cells.select("source_file", "sheet", "row_no", "col_no", F.nullif("name", F.lit("")).alias("name"), "value")


def read_latest_drop(spark: SparkSession, root: str, glob: str = "*.xlsx", path: str | None = None) -> DataFrame:
    """Cells of the newest file of each folder below ``root`` (or of ``path`` alone when given).

    Newest means the latest modification time, ties going to the greater path; lock files
    (``~$`` names) are never candidates. Only the file listing is read to choose (the content
    column is pruned), so the choice costs no file bytes. Fails when no file matches.
    """
    if path is not None:
        files = spark.read.format("binaryFile").load(path)
    else:
        listing = (_listing(spark, root, glob).select("path", "modificationTime")
                   .filter(~is_lock_file())
                   .withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)))
        newest = (listing.groupBy("folder")
                  .agg(F.max_by("path", F.struct("modificationTime", "path")).alias("path")))
        # One row per folder: the list of files to read is metadata, not data.
        chosen = [r["path"] for r in newest.collect()]
        if not chosen:
            raise FileNotFoundError(f"no file matching {glob!r} below {root}")
        files = spark.read.format("binaryFile").load(chosen)
    return files.select("path", "modificationTime").mapInPandas(_decode(root), CELL_SCHEMA)


PAYLOAD_COLUMNS = ("payload_id", "feed", "period_start", "fetched_at", "body")


def read_series_json(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Vendor response files (each a JSON array of hourly records) as landed feed payloads.

    One row per file with the ``market_payloads`` columns: the id is a hash of the file path,
    ``fetched_at`` the file's modification time and ``period_start`` NULL (the records carry
    their own stamps). The result feeds the market plans exactly like the landed table.
    """
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"), F.lit(feed).alias("feed"),
        F.lit(None).cast("timestamp_ntz").alias("period_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"))


def read_csv_set(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Many CSV files whose headers differ, appended by (normalised) column name.

    Each distinct header line gets one ``spark.read.csv`` over the files that share it, so a
    column never binds by position; every row is tagged with its ``source_file``. Columns absent
    from a file are NULL. All values stay text.
    """
    # The first block of a file is read in order by one task, so the smallest increasing id of
    # that block marks the file's first line.
    first_lines = (spark.read.text(paths)
                   .filter(F.col("_metadata.file_block_start") == 0)
                   .select(F.col("_metadata.file_path").alias("path"), "value",
                           F.monotonically_increasing_id().alias("_i"))
                   .groupBy("path").agg(F.min_by("value", "_i").alias("header")))
    # One row per file: the file list is metadata, not data.
    groups: dict[str, list[str]] = {}
    for r in first_lines.collect():
        groups.setdefault(r["header"], []).append(r["path"])
    frames = [spark.read.option("header", "true").csv(files).withColumn("source_file", F.col("_metadata.file_path"))
              for files in groups.values()]
    return union_drifting(frames)


ship_by_value(__name__)
