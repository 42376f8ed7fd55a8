"""Web archives: a data source that writes and reads WARC files.

Reading plans one partition per file. Equality and membership filters on headers are taken over
by the source: records are judged by their headers, and the payload of a record is only read if
the record matches and the asked schema has the ``payload`` column; else it is skipped in the file.
Writing names its files in a manifest on commit, so files of failed tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from fundspark.session import work_folder
from fundspark.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
MANIFEST = "_files.json"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are stored again rather than referred to.
COMPRESSION = 4
MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 8_000_000


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or a plain path, local or shared."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith(("/", "file:")) else f"/{path}")


def _plain(value: str) -> str:
    """A header value on one line."""
    return value.replace("\r", "%0D").replace("\n", "%0A").strip()


def record_bytes(row: dict) -> bytes:
    """One WARC record. A revisit keeps only the HTTP headers, which tell the payload's length."""
    payload = row["payload"] or b""
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http if row["record_type"] == "revisit" else http + payload
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
               "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{digest}"}
    if row["record_type"] == "revisit":
        headers |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {_plain(v)}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _hex_digest(value: str | None) -> str | None:
    """Lower-case hex of a labelled digest, which archives write in base 32 or in hex."""
    if not value:
        return None
    bare = value.rpartition(":")[2]
    return base64.b32decode(bare).hex() if len(bare) == 32 else bare.lower()


def read_records(stream: io.BufferedIOBase, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Records whose header columns lie in ``wanted``; other blocks are skipped unread."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        warc = _headers(stream)
        left = int(warc.get("content-length", 0))
        row = {"record_id": warc.get("warc-record-id", "").strip("<>"), "record_type": warc.get("warc-type"),
               "target_uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"),
               "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": _hex_digest(warc.get("warc-payload-digest")), "payload_bytes": left, "payload": None}
        if all(row[column] in values for column, values in wanted.items()):
            if warc.get("content-type", "").startswith("application/http"):
                begin = stream.tell()
                stream.readline()
                http = _headers(stream)
                left -= stream.tell() - begin
                row["payload_bytes"] = int(http.get("content-length", left))
            if with_payload and row["record_type"] != "revisit":
                row["payload"], left = stream.read(left), 0
            yield row
        stream.seek(left, io.SEEK_CUR)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns, self.wanted = path, columns, {}

    def pushFilters(self, filters: list) -> Iterator:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if column in ("record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest"):
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        store, root = _located(self.path)
        if store.get_file_info(f"{root}/{MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{root}/{MANIFEST}") as listed:
                return [ArchiveFile(f"{self.path}/{name}") for name in json.loads(listed.read())]
        info = store.get_file_info(root)
        if info.type == fs.FileType.File:
            return [ArchiveFile(self.path)]
        return [ArchiveFile(f"{self.path}/{f.base_name}") for f in store.get_file_info(fs.FileSelector(root))
                if f.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        if partition is None:
            return
        store, path = _located(partition.path)
        with io.BufferedReader(store.open_input_file(path), 1 << 20) as raw:
            stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
            rows, size = [], 0
            for row in read_records(stream, self.wanted, "payload" in self.columns):
                rows.append({c: row[c] for c in self.columns})
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes each record as a gzip member of its own, so that records can be read one by one."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = _located(self.path)
        store.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in iterator:
                for at in range(0, batch.num_rows, 200):
                    for row in batch.slice(at, 200).to_pylist():
                        out.write(gzip.compress(record_bytes(row), COMPRESSION))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, root = _located(self.path)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{MANIFEST}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


class WarcDataSource(DataSource):
    """``format("warc")``: a folder of .warc or .warc.gz files, or one such file."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session, with filters passed to the source."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Records to write for ``pages`` (page_id, url, html), one each, with repeated payloads as revisits.

    The payload is the page in UTF-8 (null: empty). Among equal payloads of at least 1000 bytes
    the page with the largest id is the response, and the others refer to it. ``date`` is the
    capture time to record, which the pages do not tell.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", payload.alias("payload")).select(
        "page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n")).where(F.col("n") >= MIN_REVISIT_BYTES)
    kept = hashed.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = hashed.join(kept.select("digest", "first"), "digest").where("page_id <> first").select("page_id", "first")
    revisit = F.col("first").isNotNull()
    return (pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")
            .select(F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
                    F.lit(date).alias("date"), F.concat(F.lit("urn:page:"), "first").alias("refers_to"),
                    F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                    F.when(~revisit, F.col("payload")).alias("payload")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder and list their records as read back.

    Sizes and digests of responses are taken from the payloads read, those of revisits from
    their headers.
    """
    use_warc(spark)
    path = work_folder(spark, "warc")
    archive_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)

    def page(urn: str) -> Column:
        return F.substring_index(urn, ":", -1).cast("long")

    records = spark.read.format("warc").load(path)
    return records.select(page("record_id").alias("page_id"),
                          F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))
