"""Data quality checks for the hourly price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count_if, expr, to_date, when

from wattledger.functions.calendar import SECONDS_PER_HOUR, hours_in_day, to_local_time


def check_hour_coverage(prices_df: DataFrame) -> DataFrame:
    """Check that each location has a price for all 23, 24 or 25 hours of each local day."""
    has_price = col("rt_lmp").isNotNull()
    # A day spans fewer than 64 hours, so each of its UTC hours maps to a distinct bit.
    utc_hour = f"floor(unix_seconds(ts_utc) / {SECONDS_PER_HOUR})"
    hour_bit = expr(f"shiftleft(1L, int(pmod({utc_hour}, 64)))")
    priced_hours = bit_count(bit_or(when(has_price, hour_bit).otherwise(0)))
    return (
        prices_df.withColumn("local_date", to_date(to_local_time("ts_utc")))
        .groupBy("location_code", "local_date")
        .agg(
            hours_in_day(col("local_date")).alias("expected_hours"),
            priced_hours.cast("long").alias("priced_hours"),
            count_if(~has_price).alias("null_prices"),
            count_if(col("price_date") != col("local_date")).alias("misdated"),
        )
        .withColumn("complete", col("priced_hours") == col("expected_hours"))
    )
