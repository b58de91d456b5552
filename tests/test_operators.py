"""Test the generic operators against pure-Python reference implementations."""

import datetime as dt
import itertools
import statistics

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_date

from tests.support.compare import values
from tests.support.rows import plant, table
from wattledger.operators.asof import asof_join
from wattledger.operators.fleet import group_plant_ids
from wattledger.operators.keys import (
    PrimaryKeyViolation,
    require_primary_key,
    upsert_rows,
)
from wattledger.operators.latest import (
    get_latest_rows_with_ties,
    get_latest_rows,
    filter_latest_date,
)
from wattledger.operators.quantiles import exact_percentiles
from wattledger.operators.runs import find_runs
from wattledger.operators.smoothing import with_exponential_average
from wattledger.operators.trailing import with_trailing_measures

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

keys = st.integers(0, 1)
series_strategy = st.dictionaries(
    st.tuples(keys, st.integers(-30, 30)), st.integers(0, 2), min_size=25
)


def date(epoch_day):
    return dt.date(1970, 1, 1) + dt.timedelta(days=epoch_day)


def create_series_df(spark, points):
    rows = [(key, date(epoch_day), value) for (key, epoch_day), value in points.items()]
    return spark.createDataFrame(rows, "key int, day date, value long")


def test_latest_rows_rank_nulls_last_and_preserve_entire_row(spark):
    df = spark.createDataFrame(
        [(1, None, "z", 9), (1, 5, "a", 8), (1, 5, "b", None)]
        + [(2, None, "a", 7)] * 2,
        "key int, time int, name string, value int",
    )
    expected = [(1, 5, "b", None), (2, None, "a", 7)]
    assert values(get_latest_rows(df, ["key"], ["time", "name"])) == expected
    assert values(get_latest_rows_with_ties(df, ["key"], ["time", "name"])) == [
        *expected,
        expected[1],
    ]
    assert values(filter_latest_date(df, ["key"], "time"), "name") == [("a",), ("b",)]


@property_test_settings
@given(series_strategy, st.integers(1, 9))
def test_find_runs_is_independent_of_block_size(spark, points, block_days):
    expected = []
    for (key, epoch_day), value in sorted(points.items()):
        run = expected[-1] if expected else None
        if run and run[:2] == (key, value > 0) and (date(epoch_day) - run[3]).days <= 3:
            expected[-1] = (*run[:3], date(epoch_day), run[4] + 1, run[5] + value)
        else:
            expected.append(
                (key, value > 0, date(epoch_day), date(epoch_day), 1, value)
            )
    df = create_series_df(spark, points).withColumns(
        {"is_on": col("value") > 0, "block": floor(unix_date("day") / block_days)}
    )
    options = {
        "same": ["is_on"],
        "max_gap": dt.timedelta(days=3),
        "measures": {"value": F.sum},
    }
    assert values(find_runs(df, ["key"], "day", block="block", **options)) == sorted(
        expected
    )


@property_test_settings
@given(series_strategy, series_strategy, st.booleans())
def test_asof_join_matches_latest_preceding_row(
    spark, left_points, right_points, strict
):
    expected = []
    for (key, epoch_day), value in left_points.items():
        cutoff = epoch_day - 1 if strict else epoch_day
        candidates = [
            (date(n), v)
            for (k, n), v in right_points.items()
            if k == key and n <= cutoff
        ]
        expected += [
            (key, date(epoch_day), value, *max(candidates, default=(None, None)))
        ] * 2
    left_df = create_series_df(spark, left_points).union(
        create_series_df(spark, left_points)
    )
    right_df = create_series_df(spark, right_points).toDF("key", "since", "fact")
    result_df = asof_join(
        left_df, right_df, ["key"], "day", "since", strictly_before=strict
    )
    assert values(result_df) == sorted(expected)


@property_test_settings
@given(series_strategy, st.integers(1, 4))
def test_trailing_windows_span_block_boundaries(spark, points, lookback):
    expected = [
        (
            key,
            date(n),
            value,
            sum(points.get((key, n - lag), 0) for lag in range(lookback + 1)),
        )
        for (key, n), value in sorted(points.items())
    ]

    def build_measures(window):
        return {"summed": F.sum("value").over(window.rangeBetween(-lookback, 0))}

    result_df = with_trailing_measures(
        create_series_df(spark, points), ["key"], "day", lookback, build_measures
    )
    assert values(result_df) == expected


@property_test_settings
@given(st.lists(st.tuples(keys, st.none() | st.integers(-4, 4)), min_size=6))
@example([(0, 1), (0, 4), (1, None)])
def test_exact_percentiles_match_min_median_and_max(spark, pairs):
    expected = []
    non_null_pairs = sorted(pair for pair in pairs if pair[1] is not None)
    for key, group in itertools.groupby(non_null_pairs, key=lambda pair: pair[0]):
        samples = [value for _, value in group]
        expected.append(
            (key, len(samples), min(samples), statistics.median(samples), max(samples))
        )
    df = spark.createDataFrame(pairs, "key int, value long")
    result_df = exact_percentiles(
        df, ["key"], "value", {"low": 0, "middle": 50, "high": 100}
    )
    assert values(result_df) == expected


@pytest.mark.parametrize("decay, length", [(0.94, 24_000), (0.01, 450)])
def test_exponential_average_matches_recurrence_on_long_series(spark, decay, length):
    series = [(step * 7919 % 101) / 10 for step in range(1, length)]
    expected = itertools.accumulate(
        series, lambda acc, x: decay * acc + (1 - decay) * x
    )
    df = spark.range(1, length).selectExpr(
        "1 AS key", "id", "id * 7919 % 101 / 10 AS value"
    )
    result_df = with_exponential_average(df, ["key"], "id", "value", decay, "average")
    averages = [average for _, average in values(result_df, "id", "average")]
    assert averages == pytest.approx(list(expected), 1e-10)


def test_upsert_replaces_whole_rows_and_respects_versions(spark):
    schema = "key int, version int, value int"
    target_df = spark.createDataFrame(
        [(1, None, 10), (2, 5, 20), (3, 5, 30), (4, 5, 40)], schema
    )
    updates_df = spark.createDataFrame(
        [(1, 1, None), (2, 4, 21), (3, 5, 31), (5, None, 51)], schema
    )
    unversioned_rows = [(1, 1, None), (2, 4, 21), (3, 5, 31), (4, 5, 40), (5, None, 51)]
    assert values(upsert_rows(target_df, updates_df, ["key"])) == unversioned_rows
    versioned_df = upsert_rows(target_df, updates_df, ["key"], ["version"])
    assert values(versioned_df) == [
        unversioned_rows[0],
        (2, 5, 20),
        *unversioned_rows[2:],
    ]
    assert values(
        upsert_rows(versioned_df, updates_df, ["key"], ["version"])
    ) == values(versioned_df)


@pytest.mark.parametrize(
    "second, problem", [((1, 1), "repeated_key"), ((1, None), "missing_key")]
)
def test_primary_key_violation_reports_offending_key(spark, second, problem):
    with pytest.raises(PrimaryKeyViolation, match=f"{problem}: a=1, b={second[1]}"):
        require_primary_key(
            spark.createDataFrame([(1, 1), second], "a int, b int"), ["a", "b"]
        )


def test_group_plant_ids_splits_skewed_node(spark):
    plants_df = table(
        spark, "plants", [*map(plant, range(3000)), plant(-1, node_code="QUIET")]
    )
    groups = [
        ids for (ids,) in values(group_plant_ids(plants_df, ["node_code"]), "plant_ids")
    ]
    assert sorted(itertools.chain(*groups)) == list(range(-1, 3000))
    assert max(map(len, groups)) < 400
