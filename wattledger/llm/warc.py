"""Write pages to WARC 1.1 archives with revisit records, and read the archives back.

Each task streams its own files, one gzip member per record. File names are unique per task attempt
and only files listed in the committed manifest are read, so failed or duplicate attempts do not
affect the result.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import string
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_replace,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
)

from wattledger.files import resolve_location
from wattledger.llm.batches import sanitize_utf8
from wattledger.llm.joins import salted_join
from wattledger.llm.steps import save
from wattledger.storage import Workspace, scratch_space

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_MANIFEST_SCHEMA = "path string, records long, size_bytes long"
_RECORDS_SCHEMA = "page_id long, url string, record_type string, payload_digest string, payload binary"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_BYTES_PER_TASK = 128 << 20
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record: file offset and length, headers by lowercase name, and HTTP payload."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes

    @property
    def kind(self) -> str:
        return self.headers["warc-type"]

    @property
    def url(self) -> str:
        return self.headers.get("warc-target-uri", NO_URL)

    @property
    def payload_digest(self) -> str:
        """Digest of the full payload: computed for responses, read from the header for revisits."""
        if self.kind == "revisit":
            return self.headers.get("warc-payload-digest", "").removeprefix("sha1:")
        return _payload_digest(self.payload)

    @property
    def payload_bytes(self) -> int | None:
        return (
            self.number("payload-length")
            if self.kind == "revisit"
            else len(self.payload)
        )

    def number(self, header: str) -> int | None:
        return int(self.headers[header]) if header in self.headers else None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row to a new ``output_dir`` and return the file manifest.

    ``pages`` has ``page_id``, ``url``, ``html`` and an optional ``fetched_at`` timestamp, which
    defaults to 1970-01-01. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest ``page_id`` is written as a response and the others as revisits.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. A null ``page_id``
    sorts lowest, and rows that tie for the largest are all responses. Payloads are never split
    across records. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    root = Workspace.at(spark, output_dir).root
    has_timestamp = dict(pages.dtypes).get("fetched_at") == "timestamp"
    seconds = coalesce(unix_seconds("fetched_at"), lit(0)) if has_timestamp else lit(0)
    capture_time = timestamp_add(
        "second", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(sanitize_utf8("url"), lit("")), lit(NO_URL)).alias("url"),
        regexp_replace(capture_time.cast("string"), " (.*)", "T$1Z").alias("date"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            zlib.compress(_build_page_record(**page), gzip_level, _GZIP_WBITS)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        for first_record in records:
            yield _write_file(
                root, itertools.chain([first_record], records), file_bytes
            )

    with scratch_space(spark) as scratch:
        revisits = _find_revisits(
            scratch, captures.filter(F.length("payload") >= min_revisit_bytes)
        )
        is_revisit = expr("page_id <=> revisit_id AND digest = revisit_digest")
        output_df = captures.join(revisits, is_revisit, "left")
        output_df = output_df.select("page_id", "url", "date", "payload", "original")
        output_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{root}/manifest"
        )
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``path``, ``records`` and ``size_bytes`` of each archive in ``archive_dir``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def partition_archive_paths(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest's paths, scaling the partition count with the total file size."""
    num_files, total_bytes = manifest.agg(F.count("*"), F.sum("size_bytes")).first()
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, (total_bytes or 0) // _BYTES_PER_TASK)
    return manifest.select("path").repartition(max(min(num_partitions, num_files), 1))


def read_pages(manifest: DataFrame) -> DataFrame:
    """Read each capture's ``page_id``, ``url`` and ``payload``, resolving revisit payloads."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        names = [column.split()[0] for column in _RECORDS_SCHEMA.split(", ")]
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = (
            (
                record.number("page-id"),
                record.url,
                record.kind,
                record.payload_digest,
                record.payload,
            )
            for path in paths
            for record in read_captures(path)
        )
        for chunk in itertools.batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), arrow_types)), names=names
            )

    workspace = Workspace.fresh(manifest.sparkSession, "archived_pages")
    records = save(
        workspace,
        partition_archive_paths(manifest).mapInArrow(read_partition, _RECORDS_SCHEMA),
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    revisit_counts = revisits.groupBy("payload_digest").count()
    originals = responses.join(revisit_counts, "payload_digest", "left_semi")
    payloads = save(workspace, originals.select("payload_digest", "payload").distinct())
    resolved_revisits = salted_join(
        revisits, payloads, revisit_counts, "page_id", "left"
    )
    return responses.unionByName(resolved_revisits).select("page_id", "url", "payload")


def read_captures(path: str) -> Iterator[WarcRecord]:
    """Yield the response and revisit records of one archive, raising an error if it is corrupt."""
    filesystem, location = resolve_location(path)
    with filesystem.open_input_stream(
        location, compression=None, buffer_size=1 << 20
    ) as file:
        for offset, length, content in _iter_gzip_members(file):
            raw_headers, _, body = content.partition(b"\r\n\r\n")
            fields = (
                line.partition(":") for line in raw_headers.decode().split("\r\n")[1:]
            )
            headers = {name.lower(): value.strip() for name, _, value in fields}
            size = int(headers.get("content-length", -1))
            if not raw_headers.startswith(b"WARC/") or len(body) != size + 4:
                raise ValueError(f"no whole WARC record at byte {offset} of {path}")
            if headers["warc-type"] in ("response", "revisit"):
                yield WarcRecord(
                    offset, length, headers, body[:size].partition(b"\r\n\r\n")[2]
                )


def _find_revisits(scratch: Workspace, captures: DataFrame) -> DataFrame:
    """Find the duplicate pages to write as revisit records, without shuffling payloads."""
    metadata = save(scratch, captures.drop("payload"))
    groups = metadata.groupBy("digest").agg(
        F.max(struct("page_id", "url", "date")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicate_groups = save(scratch, groups.filter("copies > 1"))
    duplicates = salted_join(
        metadata,
        duplicate_groups,
        duplicate_groups.select("digest", "copies"),
        "page_id",
    )
    revisits = duplicates.filter(
        "page_id IS DISTINCT FROM original.page_id"
    ).selectExpr("page_id AS revisit_id", "digest AS revisit_digest", "original")
    return save(scratch, revisits.distinct())


def _write_file(
    root: str, records: Iterator[bytes], target_bytes: int
) -> pa.RecordBatch:
    """Write records until the file reaches ``target_bytes``, and return its manifest row."""
    filesystem, folder = resolve_location(root)
    name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
    headers = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    fields = b"software: wattledger\r\nformat: WARC File Format 1.1\r\n"
    warcinfo = _serialize_record(
        "warcinfo", uuid.uuid4(), "1970-01-01T00:00:00Z", headers, fields
    )
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        f"{folder}/.{name}", None, buffer_size=1 << 20
    ) as file:
        count, size = 0, file.write(zlib.compress(warcinfo, wbits=_GZIP_WBITS))
        for record in records:
            count, size = count + 1, size + file.write(record)
            if size >= target_bytes:
                break
    filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")
    return pa.record_batch(
        {"path": [f"{root}/{name}"], "records": [count], "size_bytes": [size]}
    )


def _build_page_record(
    page_id: int | None, url: str, date: str, payload: bytes, original: dict | None
) -> bytes:
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    warc_headers = {
        "WARC-Target-URI": _encode_header_url(url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original is None:
        return _serialize_record(
            "response", uuid.uuid4(), date, warc_headers, http_headers + payload
        )
    warc_headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": _encode_header_url(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return _serialize_record("revisit", uuid.uuid4(), date, warc_headers, http_headers)


def _serialize_record(
    warc_type: str, record_id: uuid.UUID, date: str, headers: dict, block: bytes
) -> bytes:
    base_headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
    }
    fields = base_headers | headers | {"Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _encode_header_url(url: str) -> str:
    """Percent-encode spaces, line breaks and other characters that are unsafe in a header."""
    return urllib.parse.quote(url, safe=string.punctuation)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, file.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or file.read(_READ_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length
