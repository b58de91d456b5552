"""As-of join: match each row to the latest fact available at its date."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, isnotnull, last, struct, when

from wattledger.operators.effort import hint_shuffle_join


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fact_time_col: str,
    *,
    strictly_before: bool = False,
    carry_rows: bool = False,
) -> DataFrame:
    """Left join each row to the latest fact with the same key at or before the row's time.

    ``facts`` must have one row per key and time. Only the distinct lookup times are unioned into a
    key's timeline, so the window size is bounded by the date range regardless of key skew. The
    matches are then joined back with an equi-join.

    When few rows share a key and time, set ``carry_rows`` to union the full rows instead. This
    avoids the join, and also the shuffle if both tables are co-partitioned on a subset of the keys.
    """
    fact_cols = [name for name in facts.columns if name not in keys]
    packed_facts = facts.select(
        *keys, col(fact_time_col).alias(time_col), struct(*fact_cols).alias("fact")
    )
    lookups = df if carry_rows else df.select(*keys, time_col).distinct()
    timeline = packed_facts.unionByName(lookups, allowMissingColumns=True).withColumn(
        "is_question", col("fact").isNull()
    )
    tiebreaker = desc("is_question") if strictly_before else asc("is_question")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    join_keys = [*keys, time_col]
    keys_not_null = reduce(and_, map(isnotnull, join_keys))
    latest_fact = when(
        keys_not_null, last("fact", ignorenulls=True).over(running_window)
    )
    matches = (
        timeline.withColumn("fact", latest_fact)
        .filter("is_question")
        .select(*join_keys, *lookups.drop(*join_keys).columns, "fact.*")
    )
    return (
        matches
        if carry_rows
        else df.join(hint_shuffle_join(matches), join_keys, "left")
    )
