"""List, read, write and move individual workspace files in parallel Spark tasks.

Spark's ``binaryFile`` source is unsuitable for a drop folder: it skips empty files, which must be
reported, and holds the entire listing in one process. Here the listing is a regular DataFrame.
Every ``path`` is relative to the workspace, and every task is idempotent.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.schemas import BINARY, TIMESTAMP, LONG, STRING, schema
from wattledger.storage import Workspace

LISTING_SCHEMA = schema(path=STRING, size_bytes=LONG, written_at=TIMESTAMP)

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_files(space: Workspace, folder: str, levels: int) -> DataFrame:
    """List the entries of ``folder`` up to ``levels`` deep, skipping names that start with a dot.

    Directories at the same level are listed in parallel. The size is null for entries that cannot
    be read as files, such as directories beyond the depth limit and entries with non-UTF-8 names.
    """
    location = space.root
    arrow_schema = to_arrow_schema(LISTING_SCHEMA)

    def expand_directories(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Replace each directory (null ``written_at``) with its entries; keep other rows as is."""
        filesystem, root = resolve_location(location)
        for batch in batches:
            yield batch.filter(batch["written_at"].is_valid()).cast(arrow_schema)
            for path in batch["path"].filter(batch["written_at"].is_null()).to_pylist():
                entries = (
                    (f"{path}/{name}", size, mtime)
                    for name, size, mtime in _iter_entries(filesystem, f"{root}/{path}")
                    if not name.startswith(".")
                )
                for chunk in itertools.batched(entries, _ENTRIES_PER_BATCH):
                    yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    root_df = space.spark.sql(
        "SELECT ? AS path, bigint(NULL) AS size_bytes, timestamp(NULL) AS written_at",
        [folder],
    )
    listing = root_df.mapInArrow(expand_directories, LISTING_SCHEMA)
    for _ in range(levels - 1):
        repartitioned = listing.repartition(
            space.spark.sparkContext.defaultParallelism, "path"
        )
        listing = repartitioned.mapInArrow(expand_directories, LISTING_SCHEMA)
    return listing


def with_file_bytes(space: Workspace, listing: DataFrame) -> DataFrame:
    """Add a ``file_bytes`` column with each file's content, or null where ``path`` is null.

    A listing is tiny compared with its files, so the partition count is based on ``size_bytes``.
    Summing the sizes takes an extra pass, so ``listing`` should be materialized.
    """
    location = space.root
    estimated_bytes = (
        listing.select(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        space.spark.sparkContext.defaultParallelism, estimated_bytes // _BYTES_PER_TASK
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_location(location)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append(
                    None if path is None else _read_file(filesystem, f"{root}/{path}")
                )
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                    chunk = batch.slice(rows_read - len(contents), len(contents))
                    yield chunk.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned = listing.repartition(num_partitions)
    return repartitioned.mapInArrow(
        read_partition, schema(listing.schema, file_bytes=BINARY)
    )


def save_files(space: Workspace, files: DataFrame) -> None:
    """Write each row's ``file_bytes`` to its ``path``. Each file is written atomically."""
    with _limit_arrow_batch_size(files.sparkSession):
        _force_evaluation(_apply_file_action(space, files, _save_file, "file_bytes"))


def save_and_list(space: Workspace, files: DataFrame) -> DataFrame:
    """Write files like ``save_files`` and materialize the rows without ``file_bytes``."""
    return materialize_scan(
        space, _apply_file_action(space, files, _save_file, "file_bytes")
    )


def materialize_scan(space: Workspace, df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that processes whole files in Python, using small Arrow batches."""
    with _limit_arrow_batch_size(df.sparkSession):
        return space.materialize(df)


def move_files(space: Workspace, moves: DataFrame) -> None:
    """Move each file from ``path`` to ``new_path``, skipping files that were already moved."""
    num_partitions = space.spark.sparkContext.defaultParallelism
    paths = moves.select("path", "new_path").repartition(num_partitions, "path")
    _force_evaluation(_apply_file_action(space, paths, _move_file, "new_path"))


def resolve_location(location: str) -> tuple[pafs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop location (not URL-encoded)."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", location
    ).groups()
    if scheme == "file":
        return pafs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    filesystem, bucket = pafs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return filesystem, bucket.rstrip("/") + path


def _iter_entries(filesystem: pafs.FileSystem, folder: str) -> Iterator[tuple]:
    """Yield ``(name, size, mtime)`` for each entry in a folder. Local listings are streamed."""
    if not isinstance(filesystem, pafs.LocalFileSystem):
        for entry in filesystem.get_file_info(
            pafs.FileSelector(folder, allow_not_found=True)
        ):
            yield entry.base_name, *(
                (entry.size, entry.mtime) if entry.is_file else (None, None)
            )
    elif os.path.isdir(folder):
        for entry in os.scandir(folder.encode()):
            name = entry.name.decode(errors="replace")
            if name.encode() != entry.name or not (entry.is_file() or entry.is_dir()):
                yield name, None, dt.datetime.now(dt.UTC)
            elif entry.is_dir():
                yield name, None, None
            else:
                yield name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000


def _apply_file_action(
    space: Workspace, df: DataFrame, action: Callable, arg_column: str
) -> DataFrame:
    """Lazily apply ``action`` to each row with a non-null path, and drop ``arg_column``."""
    location = space.root

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_location(location)
        for batch in batches:
            for path, value in zip(batch["path"].to_pylist(), batch[arg_column]):
                if path is not None:
                    action(filesystem, root, path, value.as_py())
            yield batch.drop_columns(arg_column)

    return df.mapInArrow(process_partition, df.drop(arg_column).schema)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of the Arrow batches sent to Python workers.

    A default batch holds thousands of files, and a worker retains the memory of its largest batch.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    new_limit = str(_BYTES_PER_BATCH)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, new_limit)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        elif previous_limit != new_limit:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _save_file(
    filesystem: pafs.FileSystem, root: str, path: str, content: bytes
) -> None:
    target = f"{root}/{path}"
    temp_path = f"{_make_parent_dir(filesystem, target)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, target)


def _move_file(
    filesystem: pafs.FileSystem, root: str, path: str, new_path: str
) -> None:
    source = f"{root}/{path}"
    target = f"{root}/{new_path}"
    _make_parent_dir(filesystem, target)
    try:
        filesystem.move(source, target)
    except OSError:
        source_info, target_info = filesystem.get_file_info([source, target])
        if source_info.is_file or not target_info.is_file:
            raise


def _read_file(filesystem: pafs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def _make_parent_dir(filesystem: pafs.FileSystem, path: str) -> str:
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent)
    return parent
