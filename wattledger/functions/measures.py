"""Arithmetic on prices and volumes.

Sums and differences use exact decimals. Only the final division uses floating point, so results
do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wattledger.schemas import TOTAL_DECIMAL


def total(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum over a group or window, returning 0 instead of null when there are no values."""
    summed = F.sum(value) if over is None else F.sum(value).over(over)
    return coalesce(summed, lit(0)).cast(TOTAL_DECIMAL)


def difference(minuend: Column | str, subtrahend: Column | str) -> Column:
    """Return an exact decimal difference, e.g. the basis between a node and its hub."""
    return (_to_column(minuend) - _to_column(subtrahend)).cast(TOTAL_DECIMAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for a zero denominator, e.g. realized price as revenue / energy."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null unless the denominator is positive, e.g. for a heat rate."""
    return when(_to_column(denominator) > 0, safe_divide(numerator, denominator))


def mean(value: Column | str) -> Column:
    """Return the mean of a decimal column. ``avg`` would limit it to ten decimal places."""
    return safe_divide(F.sum(value), count(value))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean of non-null values, or null if the signed weights sum to zero."""
    return safe_divide(F.sum(_to_column(value) * _to_column(weight)), F.sum(weight))


def all_hours_price(on_peak: str, off_peak: str, peak_share: Column | str) -> Column:
    """Average the peak and off-peak prices, weighted by each block's share of hours."""
    share = _to_column(peak_share)
    return col(on_peak) * share + col(off_peak) * (1 - share)


class LineFit(NamedTuple):
    """Aggregate expressions for a least-squares linear regression."""

    slope: Column
    intercept: Column
    correlation: Column


def fit_line(x: str, y: str) -> LineFit:
    """Fit a linear regression of ``y`` on ``x`` over a group of non-null pairs.

    Constant columns are detected from their exact min and max, because a floating-point variance
    can be slightly positive when it should be zero.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = covar_pop(x, y)
    x_variance = var_pop(x)
    slope = when(x_varies, try_divide(covariance, x_variance))
    correlation = try_divide(covariance, sqrt(x_variance * var_pop(y)))
    return LineFit(
        slope, mean(y) - slope * mean(x), when(x_varies & y_varies, correlation)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
