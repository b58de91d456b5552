"""Test that curve loads drop rejected and superseded rows. All test data is synthetic."""

import re

import pytest

from tests.support.compare import values
from tests.support.rows import make_quote, make_settlement_rows, table
from wattledger.config import POWER
from wattledger.operators.curves import get_accepted_curves, pivot_curves_per_file
from wattledger.operators.keys import upsert_rows
from wattledger.sources.tables import build_default_legs

LEG = "ad_hub_on_peak"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_power_settlement_rows(desk_id, *trade_dates, modified_at="2023-01-05"):
    quotes = [
        make_quote(LEG, trade_date, "3/1/2023", 51 + i)
        for i, trade_date in enumerate(trade_dates)
    ]
    return make_settlement_rows("icecleared_power", modified_at, quotes, desk_id)


def pivot_settlement_rows(spark, space, rows):
    per_file_df = pivot_curves_per_file(
        table(spark, "settlement_rows", rows), build_default_legs(spark), POWER
    )
    return space.materialize(per_file_df)


def test_rejected_files_are_dropped_without_a_join(spark, space):
    plan = get_physical_plan(
        get_accepted_curves(
            pivot_settlement_rows(
                spark, space, make_power_settlement_rows(1, "1/4/2023")
            )
        )
    )
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_validation_error_rejects_rows_with_same_non_null_file_key(spark, space):
    rows = [
        *make_power_settlement_rows(1, "1/4/2023", "2023-01-04", "1/5/2023"),
        *make_power_settlement_rows(1, "1/6/2023", modified_at="2023-01-07"),
        *make_power_settlement_rows(2, "1/4/2023") * 2,
        *make_power_settlement_rows(3, None),
        *make_power_settlement_rows(None, "1/4/2023", "1/4/2023"),
    ]
    accepted_df = get_accepted_curves(pivot_settlement_rows(spark, space, rows))
    assert values(accepted_df, "desk_id", LEG) == [(None, 52), (1, 51)]


@pytest.mark.parametrize("version", [(), ("version",)])
def test_key_ordered_upsert_matches_join_for_null_and_duplicate_keys(spark, version):
    schema = "key int, version int, value int"
    existing_rows = [
        (None, 1, 0),
        (1, None, 10),
        (1, None, 10),
        (2, 5, 20),
        (3, 5, 30),
        (3, 5, 30),
    ]
    incoming_rows = [
        (None, 2, 1),
        (1, 1, None),
        (2, 4, 21),
        (4, None, 41),
        (4, None, 42),
    ]
    input_dfs = spark.createDataFrame(existing_rows, schema), spark.createDataFrame(
        incoming_rows, schema
    )
    merged_df = upsert_rows(*input_dfs, ["key"], version, in_key_order=True)
    assert values(merged_df) == values(upsert_rows(*input_dfs, ["key"], version))
