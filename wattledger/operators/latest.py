"""Select the latest rows per key without shuffling every version of a key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc_nulls_last, rank, struct


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order_by``. Nulls sort lowest.

    Partial aggregation means each task shuffles one row per key, regardless of the number of
    duplicates. The remaining columns break ties, which makes the result deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("winner")
    )
    return latest_df.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def get_latest_rows_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows tied for the greatest ``order_by`` within each key. Nulls sort lowest.

    Spark also applies the rank limit before the shuffle, dropping superseded rows early. A key's
    top-ranked rows end up in one task, so use this only when their count is bounded, as in a sheet.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(name) for name in order_by)
    )
    ranked = df.withColumn("delivery_rank", rank().over(window))
    return ranked.filter("delivery_rank = 1").drop("delivery_rank")


def filter_latest_date(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Keep all rows on each key's latest ``date_col``, with no limit on the rows per key.

    Most keys share the same latest date. The small set of distinct latest dates is broadcast to
    prune nearly all of the history before the shuffle.
    """
    # The join implies this filter. Making it explicit lets both uses of the aggregate share a scan.
    non_null_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    latest_dates = non_null_df.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    candidates = df.join(
        broadcast(latest_dates.select(date_col).distinct()), date_col, "left_semi"
    )
    return candidates.join(latest_dates, [*keys, date_col], "left_semi")
