"""Joins and per-key aggregations that keep partitions balanced under key skew."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattledger.llm.steps import save
from wattledger.storage import Workspace

BROADCAST_BYTES = 16 << 20

_ROWS_PER_PART = 100_000
_MAX_HOT_KEYS = 10_000

_ROWS_PER_WINDOW = 1_000
_SAMPLES_PER_WINDOW = 10
_MOST_FREQUENT_KEYS = 100_000


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialised numeric table if it is small, to avoid a shuffle.

    Triggers a count unless ``at_most`` gives an upper bound on the number of rows.
    """
    return broadcast(df) if _is_broadcastable(df, at_most) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    salt_by: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Broadcast join a materialised numeric lookup table, or use ``salted_join`` if too large."""
    if _is_broadcastable(lookup_df, at_most):
        return df.join(broadcast(lookup_df), key_counts.columns[:-1], how)
    return salted_join(df, lookup_df, key_counts, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys to reduce skew.

    ``key_counts`` has the join key columns followed by each key's approximate row count in ``df``.
    The salt is a hash of the ``salt_by`` column, and lookup rows are replicated to every bucket.
    """
    join_keys = key_counts.columns[:-1]
    num_buckets = _salt_bucket_count(key_counts)
    salted_df = df.withColumn("part", pmod(xxhash64(salt_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "part", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "part"], how).drop("part")


def find_frequent_keys(workspace: Workspace, df: DataFrame, key: str) -> DataFrame:
    """Sample ``df`` to find its hot keys and save them as a table small enough to broadcast."""
    fraction = min(1.0, _SAMPLES_PER_WINDOW / _ROWS_PER_WINDOW)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = counts.filter(col("count") >= fraction * _ROWS_PER_WINDOW).orderBy(
        desc("count"), key
    )
    return save(workspace, hot_keys.limit(_MOST_FREQUENT_KEYS).select(key))


def with_key_totals(
    workspace: Workspace, df: DataFrame, frequent_keys: DataFrame, **aggs: Column
) -> DataFrame:
    """Add the per-key aggregates ``aggs`` to each row of a materialised ``df``.

    Aggregates for ``frequent_keys`` are broadcast, so those rows are not shuffled. The other rows
    are shuffled once for a window aggregation. The choice of keys does not affect the result.
    """
    keys = frequent_keys.columns
    hot_keys = broadcast(frequent_keys)
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    hot_totals = save(
        workspace, df.join(hot_keys, keys, "left_semi").groupBy(keys).agg(*agg_cols)
    )
    window_cols = {
        name: agg.over(Window.partitionBy(keys)) for name, agg in aggs.items()
    }
    unskewed_df = df.join(hot_keys, keys, "left_anti").withColumns(window_cols)
    return unskewed_df.unionByName(df.join(broadcast(hot_totals), keys))


def _salt_bucket_count(key_counts: DataFrame) -> Column:
    """Return an expression for the number of salt buckets for each row's key.

    There are few hot keys, so their hashes are inlined in the query plan to avoid an extra join.
    A key whose hash collides with a hot key is salted consistently on both sides.
    """
    *keys, count_col = key_counts.columns
    key_hash = xxhash64(
        *(col(key).cast(key_counts.schema[key].dataType) for key in keys)
    )
    hot_keys = key_counts.filter(col(count_col) > _ROWS_PER_PART).orderBy(
        desc(count_col), *keys
    )
    buckets_df = hot_keys.limit(_MAX_HOT_KEYS).select(
        ceil(col(count_col) / _ROWS_PER_PART), key_hash
    )
    hashes_by_count = defaultdict(list)
    for count, hash_value in buckets_df.collect():
        hashes_by_count[count].append(hash_value)
    cases = (
        when(key_hash.isin(hashes), count) for count, hashes in hashes_by_count.items()
    )
    return coalesce(*cases, lit(1).cast("long"))


def _is_broadcastable(df: DataFrame, at_most: int | None) -> bool:
    num_rows = df.count() if at_most is None else at_most
    return num_rows * 8 * (len(df.columns) + 1) <= BROADCAST_BYTES
