"""Handing whole texts to array code in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

# Small enough that a slice's temporary arrays stay in the processor's caches.
SLICE_BYTES = 1 << 19

_BYTES_PER_ROW = 256


def sanitize_utf8(column: Column | str = "text") -> Column:
    """A text column in which bytes that are no UTF-8 have become U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def slice_bounds(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Ranges of consecutive rows whose sizes add up to at most ``limit`` and one more row."""
    slices = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``limit`` bytes of ``text``."""
    for batch in batches:
        for start, stop in slice_bounds(_estimate_row_bytes(batch["text"]), limit):
            yield batch.slice(start, stop - start)


def make_text_udf(
    function: Callable[..., pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
    by_length: bool = False,
) -> Callable[..., Column]:
    """A column function from a function of an array of texts, and of any further arrays.

    With ``by_length`` a slice holds texts of similar length, which suits a recurrence.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = _estimate_row_bytes(columns[0])
        order = np.argsort(sizes, kind="stable") if by_length else None
        results = []
        for start, stop in slice_bounds(sizes[order] if by_length else sizes, limit):
            if by_length:
                results.append(
                    function(*(column.take(order[start:stop]) for column in columns))
                )
            else:
                results.append(function(*(column[start:stop] for column in columns)))
        joined = pa.concat_arrays(results)
        return joined.take(np.argsort(order)) if by_length else joined

    apply.__name__ = function.__name__
    # Otherwise the optimizer would evaluate the function again in each filter on its result.
    once = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text, *others: once(sanitize_utf8(text), *others)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
