"""Query tuning helpers for costs that Spark's size estimates miss: parsing, decoding and fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

ROWS_PER_TASK = 500_000

# A wide row with a price for every leg is about four times the size of a single-price row.
WIDE_ROWS_PER_TASK = ROWS_PER_TASK // 4


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new ``columns`` so that each is evaluated once per row.

    With a plain projection, predicate pushdown would copy the parsing expression into every
    downstream filter on a parsed column, including the null checks inferred from joins.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, fixing the count so Spark won't coalesce small partitions."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def estimate_partitions(df: DataFrame, fan_out: int = 1) -> int:
    """Estimate the partitions needed to sort ``df`` in memory if each row yields ``fan_out`` rows.

    Spark sizes partitions by compressed bytes, and a price compresses to only a few. This uses the
    row count instead, which triggers a job, so ``df`` should be a materialized table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, df.count() * fan_out // ROWS_PER_TASK + 1)


def repartition_by_range(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Range-partition about ``row_count`` wide rows by ``keys`` so each partition sorts in memory.

    By default, Spark coalesces small range partitions but never splits oversized ones.
    """
    num_partitions = row_count // WIDE_ROWS_PER_TASK + 1
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(num_partitions, *keys)
    return df.repartitionByRange(*keys)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that grows with the data.

    Prices compress so well that millions of rows fit under the file-size-based broadcast threshold.
    """
    return df.hint("merge")
