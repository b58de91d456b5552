"""Shared Spark helpers for materializing intermediates, sampling and summing arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from wattledger.llm.batches import sanitize_utf8
from wattledger.storage import Workspace

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_FILE = 2_000_000
_VALUES_PER_BLOCK = 1 << 15
_SUM_FAN_IN = 256


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    A worker holds several representations of a batch at once: hundreds of MB at Spark's default.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(8 << 20))


def save(space: Workspace, rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Write ``rows`` to the shared workspace, clean up their shuffle files and read them back.

    ``at_most`` is an optional upper bound on the number of narrow rows, used only to size files.
    """
    if at_most is not None:
        parallelism = space.spark.sparkContext.defaultParallelism
        rows = rows.coalesce(max(parallelism, at_most // _NARROW_ROWS_PER_FILE))
    conf = space.spark.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return space.materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing columns of the same names."""
    with_struct = rows.withColumn(temp_col := temp_column_name(), struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def excerpt(max_chars: int) -> Column:
    """Return up to ``max_chars`` characters of ``text``, from an offset derived from its hash."""
    text = sanitize_utf8()
    max_offset = greatest(length(text) - max_chars, lit(0))
    return substring(text, (uniform(text) * max_offset).cast("int") + 1, max_chars)


def sample_texts(docs: DataFrame, max_docs: int, max_chars: int) -> pa.Array:
    """Collect excerpts from a deterministic, uniform sample of up to ``max_docs`` documents."""
    sample_key = uniform("doc_id")
    sampled_docs = docs.filter(sample_key < max_docs / max(docs.count(), 1))
    excerpts = sampled_docs.select(
        sample_key.alias("draw"), excerpt(max_chars).alias("text")
    )
    return (
        excerpts.orderBy("draw", "text")
        .limit(max_docs)
        .toArrow()["text"]
        .combine_chunks()
    )


def sum_over_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray | None],
    size: int,
) -> np.ndarray:
    """Sum the ``size``-element arrays that ``partition_fn`` returns per partition, skipping None.

    Arrays are shuffled in blocks and summed by two-level tree aggregation, so no task holds more
    than a few hundred blocks for tens of thousands of partitions. Only the total is collected.
    """
    schema = "block int, team int, numbers binary"

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (values := partition_fn(batches)) is None:
            return
        values = values.astype(np.float32).ravel()
        group_id = TaskContext.get().partitionId() // _SUM_FAN_IN
        for block_id, start in enumerate(range(0, size, _VALUES_PER_BLOCK)):
            yield _make_block_batch(
                block_id, group_id, values[start : start + _VALUES_PER_BLOCK]
            )

    def sum_blocks(group: pa.Table) -> pa.Table:
        parts = (
            np.frombuffer(part.as_buffer(), np.float32) for part in group["numbers"]
        )
        total = sum(part.astype(np.float64) for part in parts).astype(np.float32)
        return pa.Table.from_batches(
            [_make_block_batch(group["block"][0].as_py(), 0, total)]
        )

    partial_sums = (
        rows.mapInArrow(emit_blocks, schema)
        .groupBy("block", "team")
        .applyInArrow(sum_blocks, schema)
    )
    blocks = (
        partial_sums.groupBy("block")
        .applyInArrow(sum_blocks, schema)
        .toArrow()
        .sort_by("block")
    )
    total = np.frombuffer(b"".join(blocks["numbers"].to_pylist()), np.float32)
    return total if len(total) else np.zeros(size, np.float32)


def _make_block_batch(
    block_id: int, group_id: int, values: np.ndarray
) -> pa.RecordBatch:
    columns = [np.int32([block_id]), np.int32([group_id]), pa.array([values.tobytes()])]
    return pa.record_batch(columns, names=["block", "team", "numbers"])
