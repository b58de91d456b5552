"""Tests for publishing financial model inputs: contract rolls, stale cells and snapshots."""

import pytest
from pyspark.sql.functions import col, expr

from tests.support.compare import assert_tables_equal, values
from tests.support.faults import stopping
from tests.support.rows import day, to_local_path, table
from wattledger.jobs import model_refresh
from wattledger.operators.curves import union_markets
from wattledger.operators.model import model_inputs
from wattledger.reports.model import build_key_data_report
from wattledger.sinks import model_store
from wattledger.sinks.ledgers import read_quarantine
from wattledger.storage import Workspace

BEFORE, EXPIRY, AFTER = DATES = [day(f"2022-12-{day_num}") for day_num in (27, 28, 29)]


@pytest.fixture
def curves(spark):
    """Return curves where only desk 1 has an expiry. Gas prices equal the trade day of month."""
    gas = [
        {"desk_id": desk_id, "trade_date": date, "strip": strip, "henry_hub": date.day}
        | {"henry_hub_expiration": expiration if desk_id == 1 else None}
        for desk_id in (1, 2)
        for date in DATES
        for strip, expiration in (("2023-01-01", EXPIRY), ("2023-02-01", "2023-01-27"))
    ]
    power = [
        {
            "desk_id": 1,
            "trade_date": BEFORE,
            "strip": "2023-06-01",
            "ad_hub_on_peak": 90,
        }
    ]
    return union_markets(
        table(spark, "gas_store", gas), table(spark, "power_store", power)
    )


def test_only_henry_hub_rolls_and_only_after_expiry(curves):
    inputs_df = model_inputs(curves)
    henry_hub = values(inputs_df.filter("curve = 'henry_hub'"), "price", "cell")
    assert henry_hub == [(27, "X4"), (27, "X5"), (28, "X4"), (28, "X5"), (29, "X5")]
    assert inputs_df.filter("cell = 'AF4'").count() == len(DATES)
    assert values(inputs_df.filter("cell = 'H4'"), "strip") == [(day("2023-06-01"),)]


def test_incremental_refresh_matches_replay_and_rebuilt_snapshots(spark, space, curves):
    for date in DATES:
        model_refresh.refresh_model(space, curves, date)
    cells_df = model_store.read_published_cells(space)
    assert values(cells_df.filter("stale"), "cell", "price") == [
        ("H4", 90),
        ("P4", None),
        ("X4", 28),
    ]
    assert set(values(cells_df, "desk_id", "model_date")) == {(1, AFTER)}

    replay_space = Workspace.fresh(spark, "replay")
    for _ in range(2):
        assert_tables_equal(
            model_refresh.replay_history(replay_space, curves), cells_df
        )
        rebuilt_df = model_refresh.rebuild_snapshots(replay_space, curves)
        assert_tables_equal(rebuilt_df, model_store.read_snapshots(space))
    assert_tables_equal(
        read_quarantine(replay_space, "model_dates"),
        read_quarantine(space, "model_dates"),
    )


@pytest.mark.parametrize(
    "remaining, cells", [("strip = '2023-01-01'", 3), ("false", 0)]
)
def test_repeated_refresh_overwrites_only_its_own_snapshot(
    space, curves, remaining, cells
):
    before_rows = values(model_refresh.rebuild_snapshots(space, curves))
    model_refresh.refresh_model(space, curves.filter(remaining), EXPIRY)
    after_df = model_store.read_snapshots(space)
    is_refreshed = col("snapshot_date") == EXPIRY
    assert after_df.filter(is_refreshed).count() == cells
    assert values(after_df.filter(~is_refreshed)) == [
        row for row in before_rows if row[1] != EXPIRY
    ]


def test_desk_without_expiry_is_quarantined_before_publish(space, curves):
    with stopping(model_store, "publish"):
        model_refresh.refresh_model(space, curves, AFTER)
    assert values(read_quarantine(space, "model_dates"), "desk_id", "trade_date") == [
        (2, AFTER)
    ]


def test_refresh_of_missing_date_does_not_fall_back_to_another_date(space, curves):
    assert model_refresh.refresh_model(space, curves, day("2022-12-30")).isEmpty()


def test_csv_export_matches_sheet_layout(space, curves):
    model_refresh.refresh_model(space, curves, BEFORE)
    (file,) = to_local_path(model_refresh.export_sheets(space)).glob("*.csv")
    assert file.read_text().splitlines()[1:] == [
        "1,4,2022-12-27,90.000000,,27.000000,,",
        "1,5,2022-12-27,,,27.000000,,",
    ]


def test_reprocessing_past_date_does_not_leak_future_prices_into_snapshot(
    space, curves
):
    sparse_df = curves.filter(
        (col("trade_date") != EXPIRY) | (col("strip") == "2023-01-01")
    )
    for date in (*DATES, EXPIRY):
        model_refresh.refresh_model(space, sparse_df, date)
    rebuilt_df = model_refresh.rebuild_snapshots(
        Workspace.fresh(space.spark, "rebuilt"), sparse_df
    )
    assert_tables_equal(model_store.read_snapshots(space), rebuilt_df)
    assert rebuilt_df.filter("trade_date > snapshot_date").isEmpty()


def test_publishing_one_desk_rewrites_only_its_bucket(space, curves):
    desk_df = model_inputs(curves, trade_date=BEFORE)
    model_store.publish(
        space, desk_df.withColumn("desk_id", expr("explode(sequence(1L, 9L))"))
    )
    files = list(to_local_path(space.table_path("model_inputs")).glob("*/*.parquet"))
    model_store.publish(space, desk_df)
    assert len(files) > 5 and sum(not file.exists() for file in files) == 1


def test_key_data_report_aligns_prices_by_month_and_covers_all_slots(spark, space):
    strips = [
        day(f"{2023 + month // 12}-{month % 12 + 1:02}-01") for month in range(13)
    ]
    gas = [
        {"desk_id": 1, "trade_date": date, "strip": strip, "henry_hub": price}
        | {"tgp_z4_200l": 1, "henry_hub_expiration": EXPIRY}
        for date, num_strips in ((BEFORE, 13), (EXPIRY, 12))
        for price, strip in enumerate(strips[:num_strips], start=1)
    ]
    block_prices = {"ad_hub_on_peak": 50, "ad_hub_off_peak": 50}
    power = [{"desk_id": 1, "trade_date": EXPIRY, "strip": strips[2], **block_prices}]
    curves_df = union_markets(
        table(spark, "gas_store", gas), table(spark, "power_store", power)
    )
    row = (
        build_key_data_report(space, model_inputs(curves_df))
        .filter(col("trade_date") == EXPIRY)
        .first()
    )
    assert (row.front_strip, row.front_gas_price, row.spread_months) == (
        strips[2],
        4,
        1,
    )
    assert row.spark_spread == pytest.approx(50 - 7 * 4)
    assert (row.year_gas_price, row.curve_gas_price) == (7.5, 8)
    assert (row.cells, row.stale_cells, row.blank_cells, row.misaligned_slots) == (
        41,
        3,
        13,
        1,
    )
