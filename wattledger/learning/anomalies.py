"""Detect likely errors in incoming settlement prices using baselines fitted to stored curves.

Each price has two measures: ``move``, the change from the contract's previous price, and ``step``,
the change from the previous delivery month on the same curve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    month,
    percentile,
    rint,
    sqrt,
    try_divide,
    when,
)

from wattledger.functions.calendar import calendar_months_between
from wattledger.operators.asof import asof_join
from wattledger.operators.curves import (
    CONTRACT,
    DESK_DATE,
    repartition_for_unpivot,
    get_leg_prices,
    estimate_unpivot_partitions,
    with_previous_price,
)
from wattledger.operators.effort import estimate_partitions
from wattledger.operators.quantiles import exact_percentiles
from wattledger.operators.quotes import SETTLEMENT_FILE, get_leg_quotes
from wattledger.storage import Workspace

ANOMALY_THRESHOLD = 8.0

# Measures are rounded to this tick size before fitting to keep their cardinality low.
_TICK = 0.001

# Minimum spread as a fraction of price: low historical volatility does not rule out such a move.
_MIN_RELATIVE_SPREAD = 0.01

# Standard deviations between the 10th and 90th percentiles of a normal distribution.
_NORMAL_INTERDECILE_RANGE = 2.563


def score_settlements(
    space: Workspace,
    settlement_rows: DataFrame,
    legs: DataFrame,
    curves: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return one row per priced leg quote, with robust z-scores against the historical baseline.

    ``move_score`` scores the move from the last stored price, and ``shape_score`` is the lower of
    the scores for the steps into and out of the quote. A mistyped price scores high on both, while
    its neighbours and a reversion from a stored error do not, so the lower score is used. An
    entirely wrong curve may keep its shape, so ``curve_score``, its median move score, replaces
    ``shape_score`` when higher. The result is ``anomaly_score``, null if no score is available.
    """
    quote_columns = ("row_index", "leg", "trade_date", "strip", "price")
    priced_quotes = get_leg_quotes(settlement_rows, legs).filter("price IS NOT NULL")
    quotes = space.materialize(priced_quotes.select(*SETTLEMENT_FILE, *quote_columns))
    num_quote_partitions = estimate_partitions(quotes)
    repartition_args = (
        num_quote_partitions + estimate_unpivot_partitions(curves),
        "desk_id",
        "strip",
    )
    stored_prices = get_leg_prices(curves.repartition(*repartition_args)).selectExpr(
        *CONTRACT, "trade_date AS previous_date", "price AS previous_price"
    )
    quotes_with_previous = asof_join(
        quotes.repartition(*repartition_args),
        stored_prices,
        CONTRACT,
        "trade_date",
        "previous_date",
        strictly_before=True,
        carry_rows=True,
    )
    curve_window = Window.partitionBy(*SETTLEMENT_FILE, "leg", "trade_date").orderBy(
        "strip", "row_index"
    )
    full_curve_window = curve_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    anomaly_score = least("move_score", greatest("shape_score", "curve_score"))
    return (
        quotes_with_previous.repartition(
            num_quote_partitions, *SETTLEMENT_FILE, "trade_date"
        )
        .withColumn("month", month("strip"))
        .join(fit_baselines(curves), ["leg", "month"], "left")
        .withColumn(
            "move_score", _robust_z_score("move", _daily_move(), col("previous_price"))
        )
        .withColumn(
            "step_score",
            _robust_z_score(
                "step",
                _month_to_month_change(curve_window),
                lag("price").over(curve_window),
            ),
        )
        .select(
            "source_file",
            "desk_id",
            *quote_columns,
            "previous_price",
            "move_score",
            least("step_score", lead("step_score").over(curve_window)).alias(
                "shape_score"
            ),
            percentile("move_score", 0.5).over(full_curve_window).alias("curve_score"),
        )
        .withColumn("anomaly_score", anomaly_score)
        .withColumn("is_suspect", coalesce(anomaly_score >= threshold, lit(False)))
    )


def fit_baselines(curves: DataFrame) -> DataFrame:
    """Estimate both measures' centre and spread per leg and calendar month (up to 12 rows per leg).

    The history also contains errors, so the estimates use percentiles rather than moments.
    Unchanged prices are excluded: they say nothing about the size of an illiquid leg's moves.
    """

    def to_ticks(prices: DataFrame, measure_name: str, measure: Column) -> DataFrame:
        return prices.select(
            "leg",
            month("strip").alias("month"),
            lit(measure_name).alias("measure"),
            rint(measure / _TICK).cast("long").alias("ticks"),
        )

    def pivot_measure(measure_name: str, ticks: Column) -> Column:
        return F.max(when(col("measure") == measure_name, ticks * _TICK))

    contract_prices = with_previous_price(
        get_leg_prices(repartition_for_unpivot(curves, "desk_id", "strip"))
    )
    moves = to_ticks(
        contract_prices.filter("price <> previous_price"), "move", _daily_move()
    )
    curve_window = Window.partitionBy(*DESK_DATE, "leg").orderBy("strip")
    steps = to_ticks(
        get_leg_prices(repartition_for_unpivot(curves, *DESK_DATE)),
        "step",
        _month_to_month_change(curve_window),
    )
    percentiles = {"low": 10, "middle": 50, "high": 90}
    spread = greatest((col("high") - col("low")) / _NORMAL_INTERDECILE_RANGE, lit(1.0))
    return broadcast(
        exact_percentiles(
            moves.union(steps), ["leg", "month", "measure"], "ticks", percentiles
        )
        .groupBy("leg", "month")
        .agg(
            *(
                pivot_measure(name, col("middle")).alias(f"{name}_centre")
                for name in ("move", "step")
            ),
            *(
                pivot_measure(name, spread).alias(f"{name}_spread")
                for name in ("move", "step")
            ),
        )
    )


def _daily_move() -> Column:
    """Return the price change scaled to one day by the square root of time (random walk)."""
    change = col("price").cast("double") - col("previous_price").cast("double")
    return change / sqrt(datediff("trade_date", "previous_date"))


def _month_to_month_change(curve_window: WindowSpec) -> Column:
    change = col("price").cast("double") - lag("price").over(curve_window).cast(
        "double"
    )
    return when(
        calendar_months_between(lag("strip").over(curve_window), "strip") == 1, change
    )


def _robust_z_score(
    measure_name: str, measure: Column, reference_price: Column
) -> Column:
    spread = greatest(
        f"{measure_name}_spread", F.abs(reference_price) * _MIN_RELATIVE_SPREAD
    )
    return try_divide(F.abs(measure - col(f"{measure_name}_centre")), spread)
