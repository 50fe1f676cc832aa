"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one partition per archive file (``.warc.gz`` or ``.warc``).
A reader unpacks a record's headers first, and its payload only if the schema asks for it and
no pushed-down predicate rules the record out. In archives written here each record is a gzip
member whose header states the member's length, so the rest of a record is jumped over. Other
tools' members don't state it and are unpacked to their end. Files are written and read
through Arrow's file systems (local, HDFS, object stores).

The payload is what follows the HTTP headers, as it was transferred, or the whole block of a
record without HTTP headers. A damaged or cut-off archive is an error that names the place.

Call ``load`` for each query. Spark 4.1 remembers which predicates a DataFrame of a Python source
was last read with, and a later query on the same DataFrame without predicates gets those rows only.

Columns: ``record_id``, ``record_type``, ``target_uri``, ``record_date``, ``payload_digest``,
``refers_to``, ``payload_bytes``, ``payload``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from touchline.operators.skew import join_group_facts
from touchline.session import checkpoint_root, materialize

SCHEMA = (
    "record_id string, record_type string, target_uri string, record_date string, payload_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)
# WARC header of each column that predicates can be tested on before the payload is read.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
DIGEST_PREFIX = "sha1:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8_000_000
# The gzip extra field "sl" holds the lengths of a member, packed and unpacked.
_MEMBER = struct.Struct("<10sHccHQQ")
_GZIP_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(headers: dict[str, str], body: bytes) -> bytes:
    """One record as a gzip member of known length."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    raw = f"WARC/1.1\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(raw) + packer.flush()
    size = _MEMBER.size + len(packed) + 8
    start = _MEMBER.pack(_GZIP_START, 20, b"s", b"l", 16, size, len(raw))
    return start + packed + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF)


def _member_length(start: bytes) -> int | None:
    """The length of a gzip member that begins with ``start``, if its header states it."""
    if len(start) < _MEMBER.size:
        return None
    begin, _, s, l, width, size, _ = _MEMBER.unpack(start)
    return size if begin == _GZIP_START and (s, l, width) == (b"s", b"l", 16) else None


def _headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, and how many bytes they took."""
    headers, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line in (b"\r\n", b"\n"):
            return headers, size
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    raise EOFError


def _next_record(stream: io.BufferedIOBase, wanted: list[Filter], with_payload: bool) -> tuple[dict | None, int] | None:
    """The next record, or None in its place if it isn't wanted, and how many bytes of it are unread."""
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("no WARC record")
    headers, _ = _headers(stream)
    left = int(headers["content-length"])
    row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
    if row["payload_digest"]:
        row["payload_digest"] = row["payload_digest"].removeprefix(DIGEST_PREFIX)
    if not all(_meets(row[f.attribute[0]], f) for f in wanted):
        return None, left
    http, over_http = {}, row["record_type"] in ("response", "revisit", "request")
    if left and headers.get("content-type", "application/http" if over_http else "").startswith("application/http"):
        http, size = _headers(stream)
        left -= size
    revisit = row["record_type"] == "revisit"
    row["payload_bytes"] = int(http.get("content-length", 0)) if revisit else left
    row["payload"] = None
    if with_payload and not revisit:
        row["payload"] = stream.read(left)
        if len(row["payload"]) < left:
            raise EOFError
        left = 0
    return row, left


def read_records(file, wanted: list[Filter], with_payload: bool, name: str = "archive") -> Iterator[dict]:
    """The records of one archive that meet ``wanted``, as dictionaries of the columns."""
    at, total = 0, file.seek(0, 2)
    try:
        while at < total:
            file.seek(at)
            start = file.read(_MEMBER.size)
            length = _member_length(start)
            file.seek(at)
            stream = gzip.GzipFile(fileobj=file) if start.startswith(b"\x1f\x8b") else io.BufferedReader(file)
            if length is None:
                yield from _records_in_sequence(stream, wanted, with_payload)
                return
            if at + length > total:
                raise EOFError
            found = _next_record(stream, wanted, with_payload)
            if found and found[0]:
                yield found[0]
            at += length
    except (EOFError, ValueError, KeyError, zlib.error, gzip.BadGzipFile) as error:
        raise ValueError(f"{name} is damaged or cut off at byte {at} or later") from error


def _records_in_sequence(stream: io.BufferedIOBase, wanted: list[Filter], with_payload: bool) -> Iterator[dict]:
    """Records whose packed length isn't known: what isn't wanted is read over."""
    while found := _next_record(stream, wanted, with_payload):
        row, left = found
        while left:
            passed = len(stream.read(min(left, BATCH_BYTES)))
            if not passed:
                raise EOFError
            left -= passed
        if row:
            yield row


def _meets(value: str | None, predicate: Filter) -> bool:
    return value == predicate.value if isinstance(predicate, EqualTo) else value in predicate.value


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema, self.wanted = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality tests of header columns; Spark tests the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=False))
        # An empty list would make Spark call read() without a partition.
        return [ArchiveFile(f.path) for f in found if f.path.endswith((".warc.gz", ".warc"))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        names = self.schema.names
        schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])
        rows, size = [], 0
        with fs.FileSystem.from_uri(self.path)[0].open_input_file(partition.path) as file:
            for row in read_records(file, self.wanted, "payload" in names, partition.path):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class ArchiveWritten(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """One archive per task. A file gets its final name when the whole job has succeeded."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveWritten:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz.part"
        with files.open_output_stream(path) as out:
            for batch in iterator:
                columns = batch.select(list(HEADERS) + ["payload"])
                for k in range(batch.num_rows):
                    out.write(self._record({n: columns[n][k].as_py() for n in columns.schema.names}))
        return ArchiveWritten(path)

    @staticmethod
    def _record(row: dict) -> bytes:
        payload, revisit = row.pop("payload") or b"", row["record_type"] == "revisit"
        row["payload_digest"] = DIGEST_PREFIX + (row["payload_digest"] or payload_digest(payload))
        headers = {HEADERS[c]: " ".join(v.split()) for c, v in row.items() if v is not None}
        headers["Content-Type"] = "application/http;msgtype=response"
        if revisit:
            headers["WARC-Profile"] = SAME_PAYLOAD
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        return pack_record(headers, http.encode() + (b"" if revisit else payload))

    def commit(self, messages: list[ArchiveWritten | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.move(message.path, message.path.removesuffix(".part"))

    def abort(self, messages: list[ArchiveWritten | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.delete_file(message.path)


class WarcDataSource(DataSource):
    """Options: ``path``, the folder of the archives, as a URI or an absolute path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with predicates pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Archive one record per page. Pages with equal payloads revisit the one with the smallest key.

    A NULL page is an empty payload. Record ids are ``<urn:page:KEY>``.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    keyed = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    keyed = keyed.withColumn("content", F.sha2("payload", 256))
    groups = materialize(keyed.groupBy("content").agg(F.min("key").alias("first"), F.count("*").alias("n")), "payloads")
    urn = lambda k: F.concat(F.lit("<urn:page:"), k.cast("string"), F.lit(">"))
    revisit = F.col("key") != F.col("first")
    records = join_group_facts(keyed, groups, "content", "n").select(
        urn(F.col("key")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit("1970-01-01T00:00:00Z").alias("record_date"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.when(revisit, urn(F.col("first"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """record_id, record_type, refers_to, payload_bytes and payload_digest of responses and revisits.

    Length and digest of a response come from its payload, so that damage shows. A revisit has
    no payload; its headers say what it was.
    """
    register(spark)
    columns = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    read = lambda schema: spark.read.format("warc").schema(schema).load(path)
    about = "record_id string, record_type string, refers_to string, "

    @F.pandas_udf("string")
    def base32(digests: pd.Series) -> pd.Series:
        return digests.map(lambda d: base64.b32encode(bytes.fromhex(d)).decode())

    responses = read(about + "payload binary").where("record_type = 'response'")
    responses = responses.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    responses = responses.withColumn("payload_digest", base32(F.sha1("payload")))
    revisits = read(about + "payload_bytes long, payload_digest string").where("record_type = 'revisit'")
    return responses.select(columns).union(revisits.select(columns))


def new_archive_folder(spark: SparkSession) -> str:
    """A fresh folder for archives in the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root if ':/' in root else 'file://' + root}/touchline-work/archives-{uuid.uuid4().hex}"
