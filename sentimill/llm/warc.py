"""WARC archives as a Spark data source: ``df.write.format("warc")`` and
``spark.read.format("warc")``."""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from sentimill.session import work_dir

from .tables import stored

# Payloads shorter than this are archived again rather than referred to.
MIN_REVISIT_BYTES = 100
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
# WARC header fields by column name. Payload-Length is this writer's own field:
# it keeps the size of the payload that a revisit record leaves out.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "Payload-Length",
}
# A gzip header: its mark with method and flags, time, two bytes about the writer, and one
# extra field with a name, its size and the length of the member. Then the trailer.
MEMBER, TRAILER = "<4sIBBH2sHI", "<II"
MEMBER_BYTES, TRAILER_BYTES = struct.calcsize(MEMBER), struct.calcsize(TRAILER)
GZIP_WITH_EXTRA, LENGTH_FIELD = b"\x1f\x8b\x08\x04", b"sl"
# Decompressed at once while looking for the end of the headers.
HEAD_BYTES = 1024
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path within it."""
    # Hadoop writes local paths with one slash, which Arrow takes for relative.
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


@dataclass
class ArchivePart(InputPartition):
    path: str


@dataclass
class WrittenFiles(WriterCommitMessage):
    paths: list[str] = field(default_factory=list)


def _record(row: dict) -> bytes:
    payload = bytes(row.get("payload") or b"")
    head = [b"WARC/1.1", b"Content-Length: %d" % len(payload)]
    for column, name in FIELDS.items():
        if row.get(column) is not None:
            # A line break in a value would end its header.
            value = " ".join(str(row[column]).splitlines())
            head.append(f"{name}: {value}".encode())
    return b"\r\n".join(head) + b"\r\n\r\n" + payload + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """``record`` as a gzip member of its own. An extra field of its header holds the
    member's length, so a reader can jump to the next one."""
    deflate = zlib.compressobj(4, wbits=-zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    size = MEMBER_BYTES + len(body) + TRAILER_BYTES
    if size >= 1 << 32:
        return gzip.compress(record, compresslevel=4, mtime=0)
    head = struct.pack(MEMBER, GZIP_WITH_EXTRA, 0, 0, 255, 8, LENGTH_FIELD, 4, size)
    return head + body + struct.pack(TRAILER, zlib.crc32(record), len(record) % (1 << 32))


def _read_head(stream: io.BufferedIOBase) -> tuple[dict[str, str | None], int] | None:
    """The headers of the next record and the length of its payload; None at the end."""
    names = {name.lower(): column for column, name in FIELDS.items()}
    while (line := stream.readline()) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected the start of a WARC record, found {line[:40]!r}")
    values, length = dict.fromkeys(FIELDS), 0
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8").partition(":")
        if name.lower() == "content-length":
            length = int(value)
        elif column := names.get(name.lower()):
            values[column] = value.strip()
    return values, length


def _complete(payload: bytes, length: int) -> bytes:
    if len(payload) < length:
        raise ValueError("the archive ends within a record")
    return payload


def _matches(values: dict[str, str | None], wanted: dict[str, set[str]]) -> bool:
    return all(values[c] in allowed for c, allowed in wanted.items())


def read_records(stream: io.BufferedIOBase, wanted: dict[str, set[str]]) -> Iterator[tuple]:
    """Records whose headers match ``wanted``. Headers are parsed first; an
    unwanted record's payload is passed over."""
    while head := _read_head(stream):
        values, length = head
        if _matches(values, wanted):
            yield (*values.values(), _complete(stream.read(length), length))
        else:
            stream.seek(length, io.SEEK_CUR)


def read_members(raw: io.BufferedIOBase, wanted: dict[str, set[str]]) -> Iterator[tuple]:
    """The same for a gzip archive. Where a member says how long it is, only the start of
    it is decompressed to see the headers, and the rest only if the record is wanted. From
    the first other member on, everything is decompressed."""
    at = 0
    while start := raw.read(MEMBER_BYTES):
        mark, *_, name, _, size = struct.unpack(MEMBER, start.ljust(MEMBER_BYTES, b"\0"))
        if (mark, name) != (GZIP_WITH_EXTRA, LENGTH_FIELD):
            raw.seek(at)
            yield from read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20), wanted)
            return
        unpack, packed, text = zlib.decompressobj(zlib.MAX_WBITS | 16), start, b""
        while b"\r\n\r\n" not in text and ((more := unpack.decompress(packed, HEAD_BYTES)) or packed):
            text += more
            packed = unpack.unconsumed_tail or raw.read(min(HEAD_BYTES, at + size - raw.tell()))
        values, length = _read_head(io.BytesIO(text))
        if _matches(values, wanted):
            text += unpack.decompress(packed + raw.read(at + size - raw.tell()))
            if not unpack.eof:
                raise ValueError("the archive ends within a record")
            body = text.index(b"\r\n\r\n") + 4
            yield (*values.values(), _complete(text[body : body + length], length))
        at += size
        raw.seek(at)


class WarcReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Equality and membership tests on header fields decide before a payload is read."""
        self.wanted = {}  # Spark may plan several queries with one reader
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                allowed = set(f.value) if isinstance(f, In) else {f.value}
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, allowed) & allowed
            else:
                yield f

    def partitions(self) -> list[ArchivePart]:
        store, root = open_store(self.path)
        info = store.get_file_info(root)
        files = [info] if info.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchivePart(f.path) for f in files if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchivePart) -> Iterator[tuple]:
        if partition is None or not partition.path:
            return
        store, _ = open_store(self.path)
        with store.open_input_file(partition.path) as raw:
            read = read_members if partition.path.endswith(".gz") else read_records
            yield from read(io.BufferedReader(raw, 1 << 20), self.wanted)


class WarcWriter(DataSourceWriter):
    """Each task writes one file of separately compressed records. It has its
    final name only after the whole write succeeded; a task that ran twice
    leaves a file that no reader takes."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, rows: Iterator) -> WrittenFiles:
        store, root = open_store(self.path)
        name = f"{root}/{uuid.uuid4().hex}.warc.gz"
        out = None
        try:
            for row in rows:
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(f"{name}.part", compression=None)
                out.write(_member(_record(row.asDict())))
        finally:
            if out is not None:
                out.close()
        return WrittenFiles([name] if out is not None else [])

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, root = open_store(self.path)
        store.create_dir(root)
        for name in (n for m in messages if m for n in m.paths):
            store.move(f"{name}.part", name)


class WarcDataSource(DataSource):
    """``path`` is a file or folder of ``.warc`` and ``.warc.gz`` archives, by
    any URI that Arrow can open. Every file is one input partition."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known and let filters reach it.

    Spark keeps one set of pushed filters for each ``load``. A query that
    filters the archive in two ways has to load it twice.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set(PUSHDOWN, "true")


def to_records(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_revisit_bytes: int) -> DataFrame:
    """A WARC record for each page. Of equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest id is a response and the
    others are revisits that refer to it."""
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("target_uri"), payload.alias("payload")
    ).withColumns({"payload_digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    shared = (
        rows.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select("payload_digest", "first_id")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    return rows.join(stored(shared, "shared_payloads"), "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        "target_uri",
        F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        F.col("size").cast("string").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_pages(
    pages: DataFrame,
    path: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write the pages as WARC archives and read them back: ``page_id,
    payload_bytes, payload_digest, record_type`` and ``refers_to``.

    Size and digest of a response are those of the payload read; a revisit has
    them from its header. ``path`` is a new or empty folder, by default one
    under the shared root. Null payloads are empty and null ids stay null.
    Rows that repeat the smallest id of a payload are responses all. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    register(spark)
    path = path or work_dir(spark, "llm/warc", unique=True)
    to_records(pages, id_col, url_col, payload_col, min_revisit_bytes).write.format("warc").mode("append").save(path)
    id_type = pages.schema[id_col].dataType
    page_id = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast(id_type)
    records = lambda kind: spark.read.format("warc").load(path).filter(F.col("record_type") == kind)
    columns = ["record_id", "refers_to", "record_type"]
    read_back = records("response").select(
        *columns, F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    ).unionByName(
        records("revisit").select(
            *columns, F.col("payload_length").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        )
    )
    return read_back.select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"),
    )
