"""Day-ahead forecasts of hourly prices and daily generation, backtested on held-out days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    max_by,
    percentile,
    row_number,
    struct,
    to_date,
    unix_date,
)

from wattledger.functions.measures import safe_divide
from wattledger.learning.regression import predict_held_out
from wattledger.operators.effort import hint_shuffle_join
from wattledger.operators.intervals import PLANT_DAY
from wattledger.operators.prices import PRICE_KEY, filter_priced_hours
from wattledger.operators.trailing import with_trailing_measures
from wattledger.schemas import TOTAL_DECIMAL
from wattledger.storage import Workspace

# Spikes cannot be predicted from past prices. For training, prices are clipped to within this
# distance of the daily median, so that one spike does not distort the following days.
MAX_PRICE_DEVIATION = 30.0

_PRICE_BASELINE_DAYS = 14
_OUTPUT_BASELINE_DAYS = 42


def forecast_prices(
    workspace: Workspace, prices: DataFrame, min_days: int = 5
) -> DataFrame:
    """Forecast the hourly prices of each location's last day from the preceding days.

    The forecast starts from the two-week trailing mean for that hour. A model shared by all
    locations adjusts it using the deviations of the previous day's mean, closing and same-hour
    prices from their trailing means. The baseline is the latest price at the same hour of day.
    """
    hourly = filter_priced_hours(prices).select(
        *PRICE_KEY,
        "rt_lmp",
        to_date("local_time").alias("day"),
        hour("local_time").alias("hour"),
    )
    hourly = workspace.materialize(_with_clipped_price(hourly))
    trailing_mean = coalesce("usual_at_hour", "usual_level")

    def clipped_deviation(price_col: str, reference: Column) -> Column:
        deviation = coalesce(col(price_col) - reference, lit(0)).cast("double")
        return _clip(deviation, lit(0.0), 2 * MAX_PRICE_DEVIATION)

    examples = (
        _with_hourly_lag_features(hourly)
        .join(_compute_daily_lag_features(hourly), ["location_code", "day"])
        .filter("usual_level IS NOT NULL")
        .withColumns(
            {
                "usual": trailing_mean,
                "segment": floor(col("hour") / 6).cast("string"),
                "held_out": col("is_last_day") & (col("day_number") >= min_days),
                "label": clipped_deviation("ordinary", trailing_mean),
                "day_shift": clipped_deviation("last_level", col("usual_level")),
                "close_shift": clipped_deviation("last_close", col("usual_close")),
                "hour_shift": clipped_deviation("last_at_hour.ordinary", trailing_mean),
            }
        )
    )
    prior = {"day_shift": 0.3, "close_shift": 0.1, "hour_shift": 0.0}
    return predict_held_out(
        workspace.materialize(examples), prior, prior_strength=20_000.0
    ).select(
        *PRICE_KEY,
        col("rt_lmp").alias("actual_lmp"),
        coalesce("last_at_hour.rt_lmp", "last_price").alias("baseline_lmp"),
        (col("usual") + col("prediction")).alias("forecast_lmp"),
    )


def forecast_generation(
    workspace: Workspace,
    report: DataFrame,
    plants: DataFrame,
    held_out_days: int = 7,
    min_days: int = 28,
) -> DataFrame:
    """Forecast generation for each of a plant's latest stored days from the preceding days.

    Weather is autocorrelated, so one autoregressive model per technology is fitted to deviations
    from the plant's trailing mean. Deviations are normalized by plant size, so that plants can be
    pooled for training. The baseline is the mean of the days that are not held out.
    """
    daily = report.filter("gen_mw IS NOT NULL").select(*PLANT_DAY, "gen_mw")
    generation = col("gen_mw").cast("double")

    def lag_features(by_day: WindowSpec) -> dict[str, Column]:
        trailing_window = by_day.rangeBetween(-_OUTPUT_BASELINE_DAYS, -1)
        return {
            "usual": avg(generation).over(trailing_window),
            "size": avg(F.abs(generation)).over(trailing_window),
            "last_day": avg(generation).over(by_day.rangeBetween(-1, -1)),
            "day_before": avg(generation).over(by_day.rangeBetween(-2, -2)),
        }

    def scaled_deviation(name: str) -> Column:
        scaled = coalesce(safe_divide(col(name) - col("usual"), "size"), lit(0.0))
        return _clip(scaled, lit(0.0), 1.0)

    plant_attributes = _get_holdout_periods(daily, held_out_days, min_days).join(
        plants.selectExpr("plant_id", "technology AS segment"), "plant_id", "full"
    )
    enriched = daily.join(plant_attributes, "plant_id", "left").fillna(
        "unknown", ["segment"]
    )
    examples = (
        with_trailing_measures(
            enriched, ["plant_id"], "report_date", _OUTPUT_BASELINE_DAYS, lag_features
        ).withColumns(
            {
                "day": col("report_date"),
                "held_out": coalesce(
                    col("report_date") >= col("held_from"), lit(False)
                ),
                "label": scaled_deviation("gen_mw"),
                "last_day": scaled_deviation("last_day"),
                "day_before": scaled_deviation("day_before"),
            }
        )
        # A large drop indicates an outage rather than weather, and recovers sooner.
        .withColumn("deep_drop", least(col("last_day") + 0.5, lit(0.0)))
    )
    prior = {"last_day": 0.6, "day_before": 0.0, "deep_drop": 0.0}
    forecast = col("usual") + col("prediction") * col("size")
    return predict_held_out(
        workspace.materialize(examples), prior, prior_strength=1.0
    ).select(
        *PLANT_DAY,
        col("gen_mw").alias("actual_mw"),
        "baseline_mw",
        coalesce(forecast, "baseline_mw").alias("forecast_mw"),
    )


def _get_holdout_periods(
    daily: DataFrame, held_out_days: int, min_days: int
) -> DataFrame:
    """Return the holdout start date and pre-holdout mean output of each plant with enough days."""
    latest_first = Window.partitionBy("plant_id").orderBy(desc("report_date"))
    holdout = (
        daily.withColumn("from_end", row_number().over(latest_first))
        .filter(col("from_end") <= held_out_days)
        .groupBy("plant_id")
        .agg(F.min("report_date").alias("held_from"), F.sum("gen_mw").alias("held_mw"))
    )
    baseline = safe_divide(col("all_mw") - col("held_mw"), col("days") - held_out_days)
    return (
        daily.groupBy("plant_id")
        .agg(count("*").alias("days"), F.sum("gen_mw").alias("all_mw"))
        .filter(col("days") >= min_days)
        .join(hint_shuffle_join(holdout), "plant_id")
        .select("plant_id", "held_from", baseline.alias("baseline_mw"))
    )


def _with_clipped_price(hourly: DataFrame) -> DataFrame:
    """Add the price clipped around its daily median, as a decimal to keep means deterministic."""
    price = col("rt_lmp").cast("double")
    median = percentile(price, 0.5).over(Window.partitionBy("location_code", "day"))
    return hourly.withColumn(
        "ordinary", _clip(price, median, MAX_PRICE_DEVIATION).cast(TOTAL_DECIMAL)
    )


def _with_hourly_lag_features(hourly: DataFrame) -> DataFrame:
    """Add the latest and trailing mean prices for the same hour on earlier days."""
    by_day = Window.partitionBy("location_code", "hour").orderBy("epoch_day")
    latest = F.max(struct("ts_utc", "rt_lmp", "ordinary"))
    return hourly.withColumn("epoch_day", unix_date("day")).withColumns(
        {
            "last_at_hour": latest.over(
                by_day.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "usual_at_hour": avg("ordinary").over(
                by_day.rangeBetween(-_PRICE_BASELINE_DAYS, -1)
            ),
        }
    )


def _compute_daily_lag_features(hourly: DataFrame) -> DataFrame:
    """Compute lagged and trailing mean price features per location and day."""
    by_day = Window.partitionBy("location_code").orderBy("day")
    trailing_window = by_day.rowsBetween(-_PRICE_BASELINE_DAYS, -1)
    daily = hourly.groupBy("location_code", "day").agg(
        avg("ordinary").alias("level"),
        max_by("ordinary", "ts_utc").alias("close"),
        max_by("rt_lmp", "ts_utc").alias("price"),
    )
    return daily.select(
        "location_code",
        "day",
        row_number().over(by_day).alias("day_number"),
        lead("day").over(by_day).isNull().alias("is_last_day"),
        *(
            lag(name).over(by_day).alias(f"last_{name}")
            for name in ("level", "close", "price")
        ),
        *(
            avg(name).over(trailing_window).alias(f"usual_{name}")
            for name in ("level", "close")
        ),
    )


def _clip(value: Column, center: Column, max_deviation: float) -> Column:
    return least(greatest(value, center - max_deviation), center + max_deviation)
