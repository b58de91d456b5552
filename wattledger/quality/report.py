"""Dry-run check for a daily report load."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from wattledger.functions.calendar import month_start
from wattledger.functions.measures import difference, total
from wattledger.operators.intervals import PLANT_DAY
from wattledger.operators.keys import filter_affected_rows
from wattledger.schemas import DAILY_REPORT_SCHEMA, DOUBLE

# Differences in ratios and means within this tolerance are treated as rounding error.
TOLERANCE = 1e-6


def preview_report_upsert(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Summarize how upserting a batch of report rows would change the target, by plant and month."""
    measure_cols = [name for name in DAILY_REPORT_SCHEMA.names if name not in PLANT_DAY]
    old, new = col("old"), col("new")

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        month = month_start("report_date").alias("report_month")
        return df.select(*PLANT_DAY, month, struct(*measure_cols).alias(alias))

    def is_changed(name: str) -> Column:
        is_distinct = ~old[name].eqNullSafe(new[name])
        if DAILY_REPORT_SCHEMA[name].dataType != DOUBLE:
            return is_distinct
        return coalesce(F.abs(old[name] - new[name]) > TOLERANCE, is_distinct)

    incoming_df = pack_measures(batch_df, "new")
    affected_df = filter_affected_rows(
        pack_measures(target_df, "old"), incoming_df, "plant_id", "report_month"
    )
    is_matched = old.isNotNull() & new.isNotNull()
    has_changes = reduce(or_, map(is_changed, measure_cols))
    nulled_count = sum(
        (old[name].isNotNull() & new[name].isNull()).cast("long")
        for name in measure_cols
    )
    replaced_revenue = total(when(is_matched, old["gen_revenue"]))
    return (
        incoming_df.join(affected_df, [*PLANT_DAY, "report_month"], "full")
        .groupBy("plant_id", "report_month")
        .agg(
            count_if(old.isNull()).alias("inserted"),
            count_if(is_matched & has_changes).alias("updated"),
            count_if(is_matched & ~has_changes).alias("unchanged"),
            count_if(new.isNull()).alias("untouched"),
            F.sum(when(is_matched, nulled_count).otherwise(0)).alias("erased_values"),
            difference(total(new["gen_revenue"]), replaced_revenue).alias(
                "revenue_change"
            ),
        )
    )
