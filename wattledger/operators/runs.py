"""Find runs of consecutive rows (gaps and islands)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_date, unix_micros

from wattledger.schemas import DATE

_MICROSECOND = dt.timedelta(microseconds=1)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    same: Sequence[str] = (),
    max_gap: dt.timedelta | None = None,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
    block: str | None = None,
) -> DataFrame:
    """Aggregate each key's rows into maximal runs by ``order``, which must be unique per key.

    A run continues while the ``same`` columns are unchanged and, for dates or timestamps,
    consecutive rows are at most ``max_gap`` apart. The result has the keys, the ``same`` columns,
    ``run_start``, ``run_end``, ``run_length`` and the ``measures``, whose functions must support
    re-aggregating partial results, as ``sum``, ``min`` and ``max`` do.

    ``block`` names a column that splits the ordering into contiguous ranges, such as the day. Runs
    are then found per block and merged afterwards, which spreads a hot key over many tasks.
    """

    def to_epoch_micros(time_col: Column) -> Column:
        if df.schema[order].dataType == DATE:
            return unix_date(time_col) * (dt.timedelta(days=1) // _MICROSECOND)
        return unix_micros(time_col)

    def merge_adjacent_runs(
        runs: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("run_start")
        previous_end = lag("run_end").over(window)
        continues_run = previous_end.isNotNull()
        for name in same:
            continues_run &= col(name).eqNullSafe(lag(name).over(window))
        if max_gap is not None:
            continues_run &= (
                to_epoch_micros(col("run_start")) - to_epoch_micros(previous_end)
                <= max_gap // _MICROSECOND
            )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            runs.withColumn("opens_run", ~continues_run)
            .withColumn("run", count_if("opens_run").over(cumulative_window))
            .groupBy(*partition_keys, "run", *same)
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                F.sum("run_length").alias("run_length"),
                *(
                    agg_fn(name).alias(name)
                    for name, agg_fn in (measures or {}).items()
                ),
            )
            .drop("run")
        )

    runs = df.withColumns(
        {"run_start": col(order), "run_end": col(order), "run_length": lit(1)}
    )
    if block is not None:
        runs = merge_adjacent_runs(runs, [*keys, block])
    return merge_adjacent_runs(runs, keys)
