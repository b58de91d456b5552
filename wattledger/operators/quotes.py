"""Parse raw rows from exchange settlement files into dated quotes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    left,
    length,
    min_by,
    struct,
    when,
)

from wattledger.config import (
    MARKETS,
    OFF_PEAK_PRODUCT,
    OFF_PEAK_SUFFIX,
    PEAK_PRODUCT,
    Market,
)
from wattledger.functions.measures import difference
from wattledger.functions.parsing import parse_date
from wattledger.operators.effort import estimate_partitions, with_columns_evaluated_once

# File names are not unique: they repeat across desks, and corrections reuse the original name.
SETTLEMENT_FILE = ("desk_id", "source_file", "modified_at")

# Deduplication order: a contract's latest quote is the one that sorts last by these columns.
QUOTE_ORDER = ("modified_at", "source_file", "row_index")


def is_file_of(market: Market) -> Column:
    return col("source_file").startswith(market.file_prefix)


def file_market() -> Column:
    """Derive the market name from the file name prefix, or null if no market matches."""
    return coalesce(*(when(is_file_of(market), market.name) for market in MARKETS))


def with_trade_date(grouped_df: DataFrame) -> DataFrame:
    """Add ``trade_date`` to rows grouped by file and ``trade_date_text``.

    Unparseable text yields null. Null text defaults to the file's first valid date, ordered by
    ``first_row``.
    """
    date_text = col("trade_date_text")
    valid_row_index = when(col("stated").isNotNull(), col("first_row"))
    first_date = min_by("stated", valid_row_index).over(
        Window.partitionBy(*SETTLEMENT_FILE)
    )
    return (
        grouped_df.withColumn("stated", parse_date(date_text))
        .withColumn(
            "trade_date", when(date_text.isNull(), first_date).otherwise(col("stated"))
        )
        .drop("stated", "first_row")
    )


def fill_blank_trade_dates(df: DataFrame) -> DataFrame:
    """Return the rows with a blank trade date, with ``trade_date`` filled in from their file.

    ``df`` must contain complete files. Only rows with a blank date are shuffled in full; the rest
    are pre-aggregated to one row per file and date string.
    """
    group_keys = [*SETTLEMENT_FILE, "trade_date_text"]
    is_blank = isnull("trade_date_text")
    detail_cols = [
        when(is_blank, col(name)).alias(name) for name in df.drop(*group_keys).columns
    ]
    grouped_df = df.groupBy(*group_keys, *detail_cols).agg(
        F.min("row_index").alias("first_row")
    )
    return with_trade_date(grouped_df).filter(is_blank)


def with_dates(df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``filter_fn`` and add ``trade_date`` and ``strip``. ``df`` must hold complete files."""
    date_text = col("trade_date_text")
    strip = parse_date(col("strip_text"))
    dated_df = filter_fn(df.filter(date_text.isNotNull()))
    return with_columns_evaluated_once(
        dated_df, trade_date=parse_date(date_text), strip=strip
    ).unionByName(
        with_columns_evaluated_once(filter_fn(fill_blank_trade_dates(df)), strip=strip)
    )


def match_leg_rows(df: DataFrame, legs: DataFrame) -> DataFrame:
    """Inner join rows to legs on hub and product, adding ``leg``, ``market`` and parsed dates."""
    join_keys = ["hub", "product"]
    return with_dates(
        df, lambda rows: rows.join(legs.select(*join_keys, "leg", "market"), join_keys)
    )


def get_leg_quotes(df: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the rows that match a leg and have a valid trade date and strip."""
    return _filter_valid_quotes(match_leg_rows(df, legs))


def peak_offpeak_pairs(df: DataFrame) -> DataFrame:
    """Pivot the latest peak and off-peak prices into columns for every power hub, configured or not.

    The exchange lists a hub's off-peak block under the hub's name plus a suffix. A single
    aggregation selects both blocks, avoiding a full outer join. The aggregation is sort-based and
    a scan task can hold many millions of quotes, so they are repartitioned first.
    """
    hub, product = col("hub"), col("product")
    is_on_peak = product == PEAK_PRODUCT
    is_off_peak = (product == OFF_PEAK_PRODUCT) & hub.endswith(OFF_PEAK_SUFFIX)
    base_hub = when(is_on_peak, hub).otherwise(
        left(hub, length(hub) - len(OFF_PEAK_SUFFIX))
    )
    is_power_block = hub.isNotNull() & (is_on_peak | is_off_peak)

    def get_latest_price(block: str) -> Column:
        quote = when(col(f"is_{block}"), struct(*QUOTE_ORDER, "price"))
        return F.max(quote)["price"].alias(block)

    group_keys = ("desk_id", "base_hub", "trade_date", "strip")
    return (
        _filter_valid_quotes(with_dates(df, lambda rows: rows.filter(is_power_block)))
        .withColumns(
            {"base_hub": base_hub, "is_on_peak": is_on_peak, "is_off_peak": ~is_on_peak}
        )
        .repartition(estimate_partitions(df), *group_keys)
        .groupBy(*group_keys)
        .agg(get_latest_price("on_peak"), get_latest_price("off_peak"))
        .withColumn("peak_premium", difference("on_peak", "off_peak"))
    )


def _filter_valid_quotes(dated_df: DataFrame) -> DataFrame:
    return dated_df.filter("trade_date IS NOT NULL AND strip IS NOT NULL")
