"""Exponentially weighted moving averages (EWMA) using window sums instead of per-row recursion."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, row_number, when

# Cumulative decay over one block. It fits comfortably in a double, while its square underflows.
_DECAY_PER_BLOCK = 1e-200


def with_exponential_average(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    decay: float,
    name: str,
) -> DataFrame:
    """Add the EWMA of ``value_col`` per key as column ``name``.

    The average is seeded with the first value, then follows
    ``decay * previous_average + (1 - decay) * value``.

    Unrolled, this is a running sum of values weighted by powers of ``decay``. Those powers would
    overflow on a long history, so they are computed within blocks of rows, and earlier blocks
    contribute through their totals. Weights from three or more blocks back underflow to zero.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = max(1, int(math.log(_DECAY_PER_BLOCK) / math.log(decay)))
    series_window = Window.partitionBy(*keys)
    index = col("series_index")
    block_position = col("series_index") % block_size + 1
    decay_to_block_end = F.pow(lit(decay), block_size - block_position)
    weight = when(index == 0, 1.0).otherwise(1 - decay)

    def sum_block(lag: int) -> Column:
        block_window = series_window.orderBy("block").rangeBetween(-lag, -lag)
        return coalesce(F.sum("term").over(block_window), lit(0.0))

    running_sum = F.sum("term").over(Window.partitionBy(*keys, "block").orderBy(index))
    carryover = (sum_block(1) + sum_block(2) * decay**block_size) * F.pow(
        lit(decay), block_position
    )
    return (
        df.withColumn(
            "series_index", row_number().over(series_window.orderBy(order_col)) - 1
        )
        .withColumns(
            {
                "block": floor(index / block_size),
                "term": weight * col(value_col) * decay_to_block_end,
            }
        )
        .withColumn(name, running_sum / decay_to_block_end + carryover)
        .drop("series_index", "block", "term")
    )
