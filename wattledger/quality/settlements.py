"""Data quality checks and audit trails for the settlement files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lead,
    lower,
    regexp_replace,
    row_number,
    struct,
    when,
    xxhash64,
)

from wattledger.config import Market
from wattledger.operators.curves import CONTRACT, CURVE_KEY, DESK_DATE
from wattledger.operators.effort import estimate_partitions
from wattledger.operators.intervals import FILE_ORDER
from wattledger.operators.keys import find_key_violations, filter_affected_rows
from wattledger.operators.latest import get_latest_rows_with_ties, get_latest_rows
from wattledger.operators.quotes import (
    QUOTE_ORDER,
    fill_blank_trade_dates,
    file_market,
    get_leg_quotes,
    match_leg_rows,
)

# 2^14 HyperLogLog buckets give a standard error of about 0.8%.
_SKETCH_BITS = 14


def find_staging_key_violations(
    settlements_df: DataFrame, legs_df: DataFrame
) -> DataFrame:
    """The missing and repeated contract keys for which a load would refuse a file."""
    matched_df = match_leg_rows(settlements_df, legs_df).filter(
        col("market") == file_market()
    )
    settlement_key = ("desk_id", "leg", "trade_date", "strip")
    first_row = F.min("row_index").alias("first_row")
    return find_key_violations(
        matched_df, ("source_file", *settlement_key), first_row
    ).select("source_file", "first_row", *settlement_key, "problem", "row_count")


def summarize_filled_trade_dates(settlements_df: DataFrame) -> DataFrame:
    """Count blank trade dates per file and report the imputed date, or null if there is none."""
    return (
        fill_blank_trade_dates(settlements_df)
        .groupBy("source_file", "desk_id", "trade_date")
        .agg(count("*").alias("blank_rows"), F.min("row_index").alias("first_row"))
    )


def unmapped_products(settlements_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Find hub/product pairs that match no leg, suggesting one where the normalized names match."""
    join_key = ["hub", "product"]
    normalized_cols = {
        f"loose_{name}": lower(regexp_replace(name, "[^A-Za-z0-9]", ""))
        for name in join_key
    }
    suggestions_df = (
        legs_df.withColumns(normalized_cols)
        .groupBy(*normalized_cols)
        .agg(F.min("leg").alias("suggested_leg"))
    )
    per_desk_df = (
        settlements_df.dropna(subset=join_key)
        .join(legs_df, join_key, "left_anti")
        .groupBy(*join_key, "desk_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    return (
        per_desk_df.groupBy(join_key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("file_count").alias("file_count"),
            count("*").alias("desk_count"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumns(normalized_cols)
        .join(suggestions_df, list(normalized_cols), "left")
        .drop(*normalized_cols)
    )


def build_price_history(settlements_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of settlement prices, with each version's validity period.

    The quotes are shuffled and sorted once. They are partitioned by curve because a curve's strips
    share the same file, leg and date, and so compress far better when co-located.
    """
    partition_cols = ("desk_id", "leg", "trade_date")
    settlement_key = (*partition_cols, "strip")
    quote_window = Window.partitionBy(*settlement_key).orderBy(*QUOTE_ORDER)
    file_window = Window.partitionBy(*settlement_key).orderBy(*FILE_ORDER)
    has_later_duplicate = lead("strip").over(quote_window).isNotNull()
    for name in FILE_ORDER:
        has_later_duplicate &= col(name).eqNullSafe(lead(name).over(quote_window))
    is_first = lag("source_file").over(file_window).isNull()
    is_changed = ~col("price").eqNullSafe(lag("price").over(file_window))
    return (
        get_leg_quotes(settlements_df, legs_df)
        .select(*partition_cols, *QUOTE_ORDER, "strip", "price")
        .repartition(estimate_partitions(settlements_df), *partition_cols)
        .withColumn("recurs_in_file", has_later_duplicate)
        .filter("NOT recurs_in_file")
        # A row with a null row_index cannot supply the file's price.
        .withColumn("price", when(col("row_index").isNotNull(), col("price")))
        .withColumn("opens_version", is_first | is_changed)
        .filter("opens_version")
        .select(
            *settlement_key,
            row_number().over(file_window).cast("long").alias("version_number"),
            "price",
            "source_file",
            col("modified_at").alias("valid_from"),
            lead("modified_at").over(file_window).alias("valid_to"),
        )
    )


def curves_as_known(
    settlements_df: DataFrame, legs_df: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Return each desk's latest curves at the timezone-aware timestamp ``as_of``."""
    quotes_df = get_leg_quotes(
        settlements_df.filter(col("modified_at") <= as_of), legs_df
    )
    order_cols = ("trade_date", *QUOTE_ORDER)
    latest_df = get_latest_rows(
        quotes_df.select(*CONTRACT, *order_cols, "price"), CONTRACT, order_cols
    )
    return get_latest_rows_with_ties(
        latest_df, ["desk_id", "leg"], ["trade_date"]
    ).select(*CONTRACT, "trade_date", "price", "source_file")


def preview_upsert(
    batch_df: DataFrame, target_df: DataFrame, market: Market
) -> DataFrame:
    """Summarize how upserting a batch of curves would change the target, by desk and trade date."""
    value_struct = struct(*market.legs, *market.expiration_columns)
    old, new = col("old"), col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    nulled_count = sum(
        (old[leg].isNotNull() & new[leg].isNull()).cast("long") for leg in market.legs
    )
    affected_df = filter_affected_rows(target_df, batch_df, "desk_id", "trade_date")
    return (
        batch_df.select(*CURVE_KEY, value_struct.alias("new"))
        .join(
            affected_df.select(*CURVE_KEY, value_struct.alias("old")),
            list(CURVE_KEY),
            "full",
        )
        .groupBy(*DESK_DATE)
        .agg(
            count_if(old.isNull()).alias("inserted"),
            count_if(is_matched & ~old.eqNullSafe(new)).alias("updated"),
            count_if(is_matched & old.eqNullSafe(new)).alias("unchanged"),
            count_if(new.isNull()).alias("untouched"),
            F.sum(when(is_matched, nulled_count).otherwise(0)).alias("erased_prices"),
        )
    )


def estimate_backlog(settlements_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct contracts and files per hub in a single scan."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    contract_key = ("desk_id", "product", "trade_date_text", "strip_text")
    return (
        settlements_df.dropna(subset=["hub", *contract_key])
        .groupBy("hub")
        .agg(
            count("*").alias("row_count"),
            approx_distinct(*contract_key).alias("contracts"),
            approx_distinct("source_file").alias("file_count"),
        )
    )
