"""Per-location price spike removal by iterative sigma clipping."""

from __future__ import annotations

import bisect
import math
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.schemas import DOUBLE, LONG, MEASURE_DECIMAL, STRING, schema

_RESULT_SCHEMA = schema(
    location_code=STRING,
    rounds=LONG,
    kept=LONG,
    removed=LONG,
    base_mean=DOUBLE,
    base_stddev=DOUBLE,
    base_min=MEASURE_DECIMAL,
    base_max=MEASURE_DECIMAL,
)
_SCALE_FACTOR = 10**MEASURE_DECIMAL.scale


def clip_spikes(prices: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Sigma-clip each location's prices until convergence and return summary statistics.

    Each iteration drops prices more than ``n_sigma`` standard deviations from the mean. Spark first
    aggregates a location to a count per distinct price, so it has at most as many entries as hours
    of history, however often they were fetched. The iterations run on those counts in integer
    arithmetic, so that a price exactly on the threshold is compared without rounding error.
    """
    result_schema = to_arrow_schema(_RESULT_SCHEMA)

    def clip_location(price_counts: pa.Table) -> pa.Table:
        ordered = price_counts.sort_by("units")
        stats = _sigma_clip(
            ordered["units"].to_pylist(), ordered["count"].to_pylist(), n_sigma
        )
        location_code = price_counts["location_code"][0].as_py()
        return pa.Table.from_pylist(
            [{"location_code": location_code, **stats}], result_schema
        )

    return (
        prices.where("rt_lmp IS NOT NULL")
        .selectExpr("location_code", f"bigint(rt_lmp * {_SCALE_FACTOR}) AS units")
        .groupBy("location_code", "units")
        .count()
        .groupBy("location_code")
        .applyInArrow(clip_location, _RESULT_SCHEMA)
    )


def _sigma_clip(values: list[int], counts: list[int], n_sigma: int) -> dict:
    """Sigma-clip sorted values. Inliers are contiguous, so their moments come from prefix sums."""
    prefix_sums = [
        [0, *accumulate(count * value**power for value, count in zip(values, counts))]
        for power in range(3)
    ]
    start, end, iterations = 0, len(values), 0
    while True:
        n, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        scaled_variance = n * sum_squares - total**2
        scaled_threshold = math.isqrt(n_sigma**2 * scaled_variance)
        inlier_range = (
            bisect.bisect_left(values, -((scaled_threshold - total) // n), start, end),
            bisect.bisect_right(values, (total + scaled_threshold) // n, start, end),
        )
        if inlier_range == (start, end):
            break
        (start, end), iterations = inlier_range, iterations + 1
    return {
        "rounds": iterations,
        "kept": n,
        "removed": prefix_sums[0][-1] - n,
        "base_mean": total / n / _SCALE_FACTOR,
        "base_stddev": math.sqrt(scaled_variance) / n / _SCALE_FACTOR,
        "base_min": Decimal(values[start]) / _SCALE_FACTOR,
        "base_max": Decimal(values[end - 1]) / _SCALE_FACTOR,
    }
