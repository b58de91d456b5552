"""Trailing N-day windows that avoid processing a key's full history in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, floor, sequence, unix_date

# Block length as a multiple of the lookback. About 1 / _BLOCK_FACTOR of the rows are replicated.
_BLOCK_FACTOR = 12


def with_trailing_measures(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    lookback_days: int,
    build_measures: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from ``build_measures``, evaluated over a window ordered by day.

    Their ``rangeBetween`` frames may extend up to ``lookback_days`` back. History is partitioned
    into blocks of days. The last rows of each block are replicated to the next as lookback overlap
    and dropped once the measures are computed.
    """
    block_days = lookback_days * _BLOCK_FACTOR
    primary_block = floor(col("epoch_day") / block_days)
    blocks = sequence(
        primary_block, floor((col("epoch_day") + lookback_days) / block_days)
    )
    return (
        df.withColumn("epoch_day", unix_date(date_col))
        .withColumn("block", explode(blocks))
        # Repartition explicitly, or the window would reuse upstream partitioning by the keys alone.
        .repartition(*keys, "block")
        .withColumns(
            dict(
                build_measures(Window.partitionBy(*keys, "block").orderBy("epoch_day"))
            )
        )
        .filter(col("block") == primary_block)
        .drop("epoch_day", "block")
    )
