"""Test that task and batch counts scale with the input while their sizes stay bounded."""

import re

import pytest

from tests.support import rows as build
from tests.support.compare import values
from wattledger.operators import effort
from wattledger.operators.asof import asof_join
from wattledger.plans.catalog import QUERIES
from wattledger.plans.inputs import Inputs
from wattledger.storage import Workspace
from wattledger.streaming.settlements import track_latest_quotes


def get_shuffles(df):
    """Return the keys and partition count of each hash shuffle in the physical plan, last to first."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan)
    return [(keys, int(num_partitions)) for keys, num_partitions in matches]


@pytest.fixture
def many(spark, monkeypatch):
    """Target one row per task and return a task count above the session's defaults."""
    monkeypatch.setattr(effort, "ROWS_PER_TASK", 1, raising=False)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism) + 3


@pytest.fixture
def desks_dir(tmp_path, many):
    """Create a data directory with ``many`` desks, each with one stored price and one new quote."""
    stored_row = {
        "trade_date": "2023-01-03",
        "strip": "2023-03-01",
        "ad_hub_on_peak": 50,
    }
    quotes = [build.make_quote("ad_hub_on_peak", "1/4/2023", "3/1/2023", 51)]
    tables = {
        "curve_legs": [build.LEGS["ad_hub_on_peak"]._asdict()],
        "power_store": [{"desk_id": desk_id, **stored_row} for desk_id in range(many)],
        "settlement_rows": [
            row
            for desk_id in range(many)
            for row in build.make_settlement_rows(
                f"icecleared_power_{desk_id}", "2023-01-05", quotes, desk_id
            )
        ],
    }
    return build.write_tables(tmp_path, tables)


@pytest.mark.parametrize(
    "name",
    [
        "stale_price_runs",
        "curve_coverage",
        "settlement_anomaly_scores",
        "curve_daily_changes",
        "volatility_term_structure",
        "gas_power_correlation",
        "curve_risk_factors",
        "curve_gap_fill",
        "calendar_strip_averages",
        "model_curve_digest",
        "peak_offpeak_pairs",
        "settlement_price_versions",
    ],
)
def test_shuffle_partitions_scale_with_row_count(spark, desks_dir, many, name):
    assert (
        max(
            num_partitions
            for _, num_partitions in get_shuffles(QUERIES[name](spark, desks_dir))
        )
        >= many
    )


@pytest.fixture
def saved(monkeypatch, setting):
    """Record the intermediate tables a job materializes when only the legs are small enough to broadcast."""
    tables = []
    original_materialize = Workspace.materialize
    get_legs = Inputs.legs.fget

    def record_and_materialize(space, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        tables.append((df.columns, plan, get_shuffles(df)))
        return original_materialize(space, df)

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(Workspace, "materialize", record_and_materialize)
    monkeypatch.setattr(
        Inputs, "legs", property(lambda data: get_legs(data).hint("broadcast"))
    )
    return tables


@pytest.mark.parametrize("name", ["stream_latest_quotes", "stream_power_curve_upsert"])
def test_complete_files_are_not_reread(spark, desks_dir, many, saved, name):
    assert len(set(values(QUERIES[name](spark, desks_dir), "desk_id"))) == many
    [(plan, shuffles)] = [
        (plan, shuffles) for columns, plan, shuffles in saved if "strip" in columns
    ]
    assert "SortMergeJoin" not in plan and shuffles[0][1] >= many


def test_split_file_is_reassembled_when_batched_with_complete_file(
    spark, space, tmp_path
):
    dated_row, undated_row = build.make_settlement_rows(
        "split",
        "2023-01-05",
        [
            build.make_quote("henry_hub", "1/4/2023", "2/1/2023", 1),
            build.make_quote("henry_hub", None, "3/1/2023", 2),
        ],
    )
    quotes = [build.make_quote("henry_hub", "1/4/2023", "4/1/2023", 3)]
    complete_file_rows = build.make_settlement_rows("whole", "2023-01-05", quotes)
    build.append_stream_file(
        tmp_path, "settlement_rows", [undated_row, *complete_file_rows]
    )
    build.append_stream_file(tmp_path, "settlement_rows", [dated_row])
    data = Inputs(spark, str(tmp_path))
    latest_df = track_latest_quotes(
        space, data.stream("settlement_rows", 1), data.legs, data
    )
    assert values(latest_df, "price", "source_file") == [
        (1, "split"),
        (2, "split"),
        (3, "whole"),
    ]


def test_quotes_join_history_without_shuffling_individual_prices(spark, desks_dir):
    shuffles = get_shuffles(QUERIES["settlement_anomaly_scores"](spark, desks_dir))
    assert not [keys for keys, _ in shuffles if keys.startswith("desk_id, leg, strip")]


@pytest.mark.parametrize("strictly", [False, True])
def test_asof_join_result_is_same_with_and_without_carry_rows(spark, strictly):
    left_rows = [
        (key, day, tag)
        for key in (None, 1, 2)
        for day in (None, 1, 2, 3, 5)
        for tag in "aab"
    ]
    left_df = spark.createDataFrame(left_rows, "key int, day int, tag string")
    right_rows = [(None, 1, 10), (1, 2, 20), (1, 3, None), (2, None, 40), (3, 1, 50)]
    right_df = spark.createDataFrame(right_rows, "key int, since int, value int")
    carried_df, joined_df = (
        asof_join(
            left_df,
            right_df,
            ["key"],
            "day",
            "since",
            strictly_before=strictly,
            carry_rows=carry_rows,
        )
        for carry_rows in (True, False)
    )
    assert carried_df.columns == joined_df.columns and values(carried_df) == values(
        joined_df
    )


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Fail any ``mapInArrow`` task whose Python worker receives a batch larger than 2 MB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_with_size_check(df, func, schema):
        def check_size(batch):
            if batch.nbytes > 2 << 20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            return batch

        return map_in_arrow(df, lambda batches: func(map(check_size, batches)), schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)


@pytest.mark.parametrize(
    "name, result_rows",
    [
        ("settlement_workbook_scan", 0),
        ("stream_drop_folder_ingest", 100),
        ("drop_folder_archive", 100),
    ],
)
def test_drop_files_are_processed_in_bounded_arrow_batches(
    spark, tmp_path, small_batches_only, name, result_rows
):
    # Synthetic data: zero-filled files that are not valid workbooks.
    files = [
        build.make_drop_file(
            f"icecleared_gas_{i}.xlsx", "2023-01-05", bytes(250_000 + i)
        )
        for i in range(100)
    ]
    original_conf = spark.conf.getAll
    result_df = QUERIES[name](
        spark, build.write_tables(tmp_path, {"drop_files": files})
    )
    assert result_df.count() == result_rows and spark.conf.getAll == original_conf


def test_attachments_are_processed_in_bounded_arrow_batches(
    spark, tmp_path, small_batches_only
):
    # Synthetic data: zero-filled attachments that are not valid workbooks.
    tables = {
        "plants": [build.plant(i, folder=str(i)) for i in range(100)],
        "mail_messages": [
            build.make_message(i, "2023-01-05", bytes(250_000 + i), folder=str(i))
            for i in range(100)
        ],
    }
    assert QUERIES["daily_report_from_mail"](
        spark, build.write_tables(tmp_path, tables)
    ).isEmpty()
