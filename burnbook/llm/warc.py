"""Web archives (WARC 1.1) as a Spark data source, and pages written to them without repeated payloads.

``spark.read.format("warc")`` plans one task for each archive file. Conditions on the record type and
on other header fields are pushed into the scan: it parses a record's header first and seeks past the
payload of every record that the query doesn't want. Payloads are compressed inside their records, so
the files stay seekable.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from burnbook.operators.joins import broadcast_if_small

SCHEMA = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
HEADER_FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length",
}
# Payloads below this size are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
BATCH_BYTES = 16 << 20
MANIFEST = "manifest-"


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


def _record(row: dict, date: str) -> bytes:
    """One record; header values lose line breaks, which would end the field."""
    block = b""
    if row["record_type"] == "response":
        body = gzip.compress(row["payload"] or b"", 6, mtime=0)
        block = (b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: %d\r\n\r\n" % len(body)) + body
    fields = {HEADER_FIELDS[k]: v for k, v in row.items() if k in HEADER_FIELDS and v is not None}
    fields |= {"WARC-Date": date, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = [f"{k}: {re.sub(r'[\x00-\x1f]', ' ', str(v))}" for k, v in fields.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


class ArchiveWriter(DataSourceArrowWriter):
    """One file for each task. Only files that the manifest names count, so a repeated task does no harm."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        name = None
        for batch in iterator:
            if name is None:
                name = f"{uuid.uuid4().hex}.warc"
                out = store.open_output_stream(f"{folder}/{name}")
            for i in range(batch.num_rows):
                out.write(_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}, self.date))
        if name:
            out.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m and m.name]).encode())


class ArchiveReader(DataSourceReader):
    """Reads the records that match the pushed conditions."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, []

    def pushFilters(self, filters):
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, (EqualTo, In, IsNotNull)) else None
            if name in HEADER_FIELDS and name != "payload_bytes":
                if isinstance(condition, IsNotNull):
                    self.wanted.append((HEADER_FIELDS[name], None))
                    continue
                values = condition.value if isinstance(condition, In) else [condition.value]
                self.wanted.append((HEADER_FIELDS[name], set(values)))
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        files = [f.path for f in store.get_file_info(fs.FileSelector(folder))]
        manifests = [f for f in files if f.rpartition("/")[2].startswith(MANIFEST)]
        if manifests:
            names = [n for f in manifests for n in json.loads(store.open_input_stream(f).read())]
        else:
            names = [f.rpartition("/")[2] for f in files if f.endswith((".warc", ".warc.gz"))]
        return [ArchiveFile(n) for n in sorted(names)]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, folder = fs.FileSystem.from_uri(self.path)
        file = io.BufferedReader(store.open_input_file(f"{folder}/{partition.path}"), 1 << 16)
        if partition.path.endswith(".gz"):
            file = gzip.GzipFile(fileobj=file)
        rows, size = [], 0
        for row in records(file, self.wanted, self.payload):
            rows.append(row)
            size += 500 + len(row["payload"] or b"")
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


_ARROW = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "uri", "refers_to", "payload_digest")]
                   + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _header(file: io.BufferedIOBase) -> dict[str, str]:
    """The fields up to the next empty line."""
    fields = {}
    while line := file.readline().strip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def records(file: io.BufferedIOBase, wanted: list[tuple[str, set | None]], payload: bool) -> Iterator[dict]:
    """Records whose header fields have the wanted values, or any for None; other payloads are skipped unread."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _header(file)
        length = int(fields.get("content-length", 0))
        if any(name.lower() not in fields if values is None else fields.get(name.lower()) not in values for name, values in wanted):
            file.seek(length, io.SEEK_CUR)
            continue
        row = {column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()}
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        row["payload"] = None
        if payload and row["record_type"] != "revisit":
            block = io.BytesIO(file.read(length))
            if fields.get("content-type", "").startswith("application/http"):
                block.readline()
                encoding = _header(block).get("content-encoding")
                row["payload"] = gzip.decompress(block.read()) if encoding == "gzip" else block.read()
            else:
                row["payload"] = block.read()
        else:
            file.seek(length, io.SEEK_CUR)
        yield row


class WarcSource(DataSource):
    """Options: ``path``; ``payload`` (false: leave payloads unread); ``date`` of written records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", text_column: str = "html",
                  uri_column: str = "url") -> None:
    """One record per page: the payload is the text in UTF-8, empty for null.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest id is a response that
    holds the payload, and the others are revisits that refer to it. All smaller payloads, and pages
    without an id, are responses. Other columns are not read. Record ids are ``<urn:page:ID>``.
    """
    payload = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    pages = pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("uri"), payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")})
    repeated = (pages.where((F.col("payload_bytes") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull())
                .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "first"))
    pages = pages.join(broadcast_if_small(repeated), "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    pages.sparkSession.dataSource.register(WarcSource)
    (pages.select(
        name("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "uri",
        F.when(revisit, name("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives say about each page: its payload's size and digest, and what it refers to.

    Responses are measured on their payload; revisits carry none and are read from their headers.
    """
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.+)>$", 1).try_cast("long")
    responses = read_archive(spark, path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    revisits = read_archive(spark, path, payload=False).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
    return responses.union(revisits)
