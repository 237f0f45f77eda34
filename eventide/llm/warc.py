"""WARC archives: written, normalised to one gzip member per record, read back.

Crawls often leave a WARC file as one gzip stream, in which no record can be
reached without inflating all before it. The normaliser inflates such a stream
once, rewrites each record as its own gzip member, and writes a sidecar index
of offsets beside the archive, so that single records can be read by seeking.

Archives are files of any store that ``pyarrow.fs`` reaches by URI. Each task
handles one archive at a time as a stream and holds a block of it at most.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import stored
from eventide.session import run_folder
from eventide.sources.tables import read_parquet_table

BLOCK = 1 << 20
END = b"\r\n\r\n"
INDEX_SUFFIX = ".idx"
ARCHIVES = "archive string, records long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_uri(page_id: int | None) -> str:
    """A record's id: a UUID whose lower half is the page's id."""
    return f"<urn:uuid:{uuid.UUID(int=(1 << 127) | page_id % (1 << 64) if page_id is not None else 0)}>"


def page_of(uri: str | None) -> int | None:
    value = uuid.UUID(uri.strip("<>").removeprefix("urn:uuid:")).int if uri else 0
    low = value % (1 << 64)
    return (low - (1 << 64) if low >> 63 else low) if value else None


def record_headers(page_id: int | None, url: str | None, digest: str, payload_bytes: int, refers_to: int | None) -> tuple[bytes, bytes]:
    """WARC header and HTTP header of a page; a revisit has no payload of its
    own but tells the length of the one it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else payload_bytes),
    }
    if revisit:
        fields["WARC-Refers-To"] = record_uri(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n", http


def read_fields(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next header block, as bytes and as fields by lower-case name; empty
    at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    lines = [line]
    while line not in (b"\r\n", b"\n", b""):
        lines.append(line := stream.readline())
    parts = (text.decode("utf-8", "replace").partition(":") for text in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in parts}


@dataclass
class Member:
    """One gzip member being written; ``length`` is its compressed size."""

    sink: BinaryIO
    level: int
    length: int = 0

    def __post_init__(self) -> None:
        self.packer = zlib.compressobj(self.level, wbits=31)

    def write(self, data: bytes) -> None:
        self._put(self.packer.compress(data))

    def close(self) -> None:
        self._put(self.packer.flush())

    def _put(self, packed: bytes) -> None:
        self.sink.write(packed)
        self.length += len(packed)


def blocks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size > 0:
        block = stream.read(min(size, BLOCK))
        if not block:
            raise EOFError(f"archive ends {size} bytes before its record does")
        size -= len(block)
        yield block


def normalise_archive(source: BinaryIO, target: BinaryIO, level: int = 6) -> list[dict]:
    """Rewrite a gzip WARC, of one member or many, with a member per record.
    Returns the index: offset, compressed length, id and type of each record."""
    index, offset = [], 0
    with io.BufferedReader(gzip.GzipFile(fileobj=source), BLOCK) as stream:
        while (header := read_fields(stream))[0]:
            member = Member(target, level)
            member.write(header[0])
            for block in blocks(stream, int(header[1]["content-length"])):
                member.write(block)
            member.write(END)
            member.close()
            index.append({"offset": offset, "length": member.length, "id": header[1].get("warc-record-id"), "type": header[1].get("warc-type")})
            offset += member.length
    return index


def read_record(archive: BinaryIO, entry: dict) -> tuple:
    """One record, reached by its index entry, as a row of ``RECORDS``. The
    digest of a response is computed from what was read."""
    archive.seek(entry["offset"])
    with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive.read(entry["length"])))) as stream:
        _, fields = read_fields(stream)
        http_bytes, http = read_fields(stream)
        n_bytes, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response":
            sha, n_bytes = hashlib.sha1(), int(fields["content-length"]) - len(http_bytes)
            for block in blocks(stream, n_bytes):
                sha.update(block)
            digest = sha.hexdigest()
    return page_of(fields["warc-record-id"]), n_bytes, digest, fields["warc-type"], page_of(fields.get("warc-refers-to"))


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages with ``payload``, its ``digest``, and ``refers_to``: of equal
    payloads of at least ``min_bytes`` the page with the largest id is stored,
    the others refer to it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (
        hashed.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "holder")
    )
    # Stored, so that its size is known: a short list is sent to the pages, and
    # with a long one the join may split the pages of a very common payload.
    shared = stored(shared, "warc")
    return hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write the pages of each task as one gzip stream; returns the archives.
    Only files that the result lists belong to it: a task run again writes
    another file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as sink:
            stream = Member(sink, level)
            for batch in batches:
                for page_id, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    header, http = record_headers(page_id, url, digest, len(payload), refers_to)
                    stream.write(b"".join((header, http, payload if refers_to is None else b"", END)))
                    records += 1
            stream.close()
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

    return stored(pages.mapInArrow(write, ARCHIVES), "warc")


def each_archive(archives: DataFrame) -> DataFrame:
    """One archive per task."""
    return archives.select("archive").repartition(max(1, archives.count()))


def normalise_archives(archives: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Normalise every listed archive into ``folder``, each with its sidecar
    index: one JSON object per record and line."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                (store, path), (target_store, target) = fs.FileSystem.from_uri(uri), fs.FileSystem.from_uri(folder)
                target_store.create_dir(target, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                with store.open_input_stream(path, compression=None) as source, target_store.open_output_stream(f"{target}/{name}", compression=None) as sink:
                    index = normalise_archive(source, sink, level)
                with target_store.open_output_stream(f"{target}/{name}{INDEX_SUFFIX}", compression=None) as sink:
                    sink.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
                yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(each_archive(archives).mapInArrow(normalise, ARCHIVES), "warc")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, read through their indexes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path + INDEX_SUFFIX, compression=None) as lines, store.open_input_file(path) as archive:
                    rows = [read_record(archive, json.loads(line)) for line in lines.read().splitlines()]
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = list(zip(*rows)) or [()] * len(types)
                names = [field.split()[0] for field in RECORDS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return each_archive(archives).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives below ``folder``,
    normalise them, and return the normalised archives."""
    return normalise_archives(write_archives(with_revisits(pages), f"{folder}/streams"), f"{folder}/records")


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "archives")
    return read_archives(archive_pages(read_parquet_table(spark, tables_dir, "pages"), folder))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), held AS (
  SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS holder FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN holder = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN holder <> page_id THEN holder END AS refers_to
FROM held
"""
