"""Exact and approximate percentiles that scale to large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, when

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and each named percentile of the non-null values per key.

    A percentile that falls between two values is their mean, so 50 is the usual median; 0 and 100
    are the min and max. Rows are pre-aggregated to counts per distinct value before the shuffle,
    and only those counts are sorted. Prices on a tick grid have low cardinality, so the sort stays
    small regardless of group size.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    window = Window.partitionBy(*keys).orderBy(value_col)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cumulative_counts = counts.withColumns(
        {
            "at_or_below": F.sum("count").over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "value_count": F.sum("count").over(window.rowsBetween(start, end)),
        }
    )

    def compute_percentile(percent: int) -> Column:
        rank_offset = col("at_or_below") * 100 - col("value_count") * percent
        lower = F.min(when(rank_offset >= 0, col(value_col)))
        upper = coalesce(F.min(when(rank_offset > 0, col(value_col))), lower)
        return (lower + upper) * lit(Decimal("0.5"))

    return cumulative_counts.groupBy(*keys, "value_count").agg(
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        )
    )


def approximate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Approximate ``exact_percentiles`` using small mergeable sketches, without interpolation."""
    fractions = [percent / 100 for percent in percentiles.values()]
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            percentile_approx(value_col, fractions, _RANK_ACCURACY).alias("estimates"),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(percentiles)}
        )
        .drop("estimates")
    )
