"""Primary key validation and upserts for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from wattledger.operators.effort import repartition_by_range, hint_shuffle_join


class PrimaryKeyViolation(ValueError):
    """Raised when a batch contains a null or duplicate primary key."""


def has_null_key(keys: Sequence[str]) -> Column:
    """Check whether any key column is null, in which case the row matches no other row."""
    return reduce(or_, (col(key).isNull() for key in keys))


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Find null and duplicate keys, labeled ``missing_key`` and ``repeated_key`` respectively.

    Each violation includes its ``row_count`` and the aggregates in ``extra_aggs``.
    """
    is_null_key = reduce(or_, (col(key).isNull() for key in keys))
    violation_type = when(is_null_key, "missing_key").when(
        col("row_count") > 1, "repeated_key"
    )
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
    return key_counts.withColumn("problem", violation_type).filter(
        col("problem").isNotNull()
    )


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``PrimaryKeyViolation`` with an example key unless ``keys`` are unique and non-null."""
    violation = (
        find_key_violations(df, keys).agg(F.min(struct("problem", *keys))).first()[0]
    )
    if violation is not None:
        key_values = ", ".join(f"{key}={violation[key]}" for key in keys)
        raise PrimaryKeyViolation(f"{violation.problem}: {key_values}")


def filter_affected_rows(
    target: DataFrame, batch: DataFrame, entity_col: str, date_col: str
) -> DataFrame:
    """Keep the target rows whose (``entity_col``, ``date_col``) pair appears in the batch.

    The batch's distinct dates are few, so they are broadcast to prune most history pre-shuffle.
    """
    candidates = target.join(
        broadcast(batch.select(date_col).distinct()), date_col, "left_semi"
    )
    return candidates.join(
        batch.select(entity_col, date_col).distinct(),
        [entity_col, date_col],
        "left_semi",
    )


def with_change_kind(
    merged: DataFrame, batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row as inserted, replaced or kept by the upsert of ``batch`` into ``target``."""
    target_keys = target.select(*keys, lit("replaced").alias("change_kind"))
    changes = batch.select(*keys).join(target_keys, list(keys), "left")
    labeled = merged.join(
        changes.fillna({"change_kind": "inserted"}), list(keys), "left"
    )
    return labeled.fillna({"change_kind": "kept"})


def upsert_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    *,
    in_key_order: bool = False,
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing matched rows in full, even with null values.

    With ``version_cols``, an update is ignored when the target row is newer, so batches can safely
    arrive out of order or be replayed.

    With ``in_key_order``, both inputs are merged in one shuffle into sorted key ranges, ready to be
    written. Computing the ranges rescans the inputs, so they should be materialized tables.
    """
    valid_updates = updates
    if version_cols:
        target_versions = target.select(
            *keys, struct(*version_cols).alias("stored_version")
        )
        is_stale = coalesce(col("stored_version") > struct(*version_cols), lit(False))
        joined = updates.join(hint_shuffle_join(target_versions), list(keys), "left")
        valid_updates = joined.filter(~is_stale).drop("stored_version")
    if in_key_order:
        return _merge_in_ranges(
            target, valid_updates, keys, target.count() + updates.count()
        )
    unchanged = target.join(valid_updates, list(keys), "left_anti")
    return unchanged.unionByName(valid_updates).select(target.columns)


def _merge_in_ranges(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    combined = target.withColumn("is_update", lit(False)).unionByName(
        updates.withColumn("is_update", lit(True))
    )
    return (
        repartition_by_range(combined, row_count, *keys)
        .withColumn("has_update", bool_or("is_update").over(Window.partitionBy(*keys)))
        .filter(col("is_update") | ~col("has_update") | has_null_key(keys))
        .select(target.columns)
    )
