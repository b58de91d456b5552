"""Tests for physical plan properties that matter at scale: scans, shuffles, pushdown and skew."""

import collections
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import values
from wattledger.config import POWER
from wattledger.operators import curves as curve_operators
from wattledger.operators import prices as price_operators
from wattledger.operators.fleet import salted_join_plants
from wattledger.plans import curves, model, plants, prices, settlements
from wattledger.plans.inputs import Inputs
from wattledger.reports.plants import compute_trailing_performance
from wattledger.sources import mail


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def get_shuffle_keys(plan_text):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)


def test_all_legs_are_pivoted_in_one_shuffle(spark, sample_dir, plan):
    settlements_df, legs_df = Inputs(spark, sample_dir).settlement_backlog
    plan_text = plan(
        curve_operators.pivot_curves_per_file(settlements_df, legs_df, POWER)
    )
    assert sum("strip" in keys for keys in get_shuffle_keys(plan_text)) == 1
    assert plan_text.count("StringStartsWith(source_file,icecleared_power)") == 1
    assert len(re.findall("FileScan.*settlement_rows", plan_text)) == 1


@pytest.mark.parametrize(
    "query", [settlements.peak_offpeak_pairs, settlements.curves_as_known]
)
def test_quote_audits_scan_the_settlement_rows_twice(spark, sample_dir, plan, query):
    assert (
        len(re.findall("FileScan.*settlement_rows", plan(query(spark, sample_dir))))
        == 2
    )


def test_price_versions_shuffle_and_sort_the_quotes_once(spark, sample_dir, plan):
    quotes_plan = plan(settlements.settlement_price_versions(spark, sample_dir)).split(
        "Union"
    )[0]
    assert get_shuffle_keys(quotes_plan) == ["desk_id, leg, trade_date"]
    assert quotes_plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "query, store",
    [
        (settlements.gas_upsert_preview, "gas_store"),
        (plants.report_upsert_preview, "daily_store"),
    ],
)
def test_upsert_preview_semi_joins_store_before_shuffle(
    spark, sample_dir, plan, query, store
):
    post_scan_plan = plan(query(spark, sample_dir)).split(f"{store}.parquet")[0]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", post_scan_plan.rsplit("Exchange hash")[-1]
    )


def test_latest_attachments_avoid_sorting_or_shuffling_payloads(
    spark, sample_dir, plan, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(spark, sample_dir)
    plan_text = plan(
        mail.get_latest_attachments(inputs["mail_messages"], inputs["plants"])
    )
    stream_side, build_side = plan_text.split("BroadcastExchange", 1)
    assert "file_bytes" in stream_side and not re.search("Sort|Exchange", stream_side)
    assert "file_bytes" not in build_side and "attachments" not in build_side


def test_prices_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, sample_dir, plan
):
    post_shuffle, pre_shuffle = plan(Inputs(spark, sample_dir).prices).split("Exchange")
    assert "partial_max" in pre_shuffle
    assert (post_shuffle + pre_shuffle).count("RLIKE(instant_text") == 1


def test_daily_peak_prunes_superseded_intervals_before_single_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(plants.generation_with_daily_peak(spark, sample_dir))
    assert get_shuffle_keys(plan_text) == ["plant_id, report_date"]
    assert re.search("WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize(
    "query, keys",
    [
        (curves.curve_daily_changes, "desk_id, strip"),
        (curves.stale_price_runs, "desk_id, strip"),
        (curves.curve_coverage, "desk_id, trade_date"),
        (curves.curve_gap_fill, "desk_id, trade_date"),
        (curves.calendar_strip_averages, "desk_id, trade_date"),
    ],
)
def test_leg_reports_shuffle_only_the_wide_rows(spark, sample_dir, plan, query, keys):
    assert get_shuffle_keys(plan(query(spark, sample_dir))) == [keys]


def test_model_history_shuffles_curves_once(spark, sample_dir, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    curve_keys, expiry_keys = get_shuffle_keys(
        plan(model.model_inputs_history(spark, sample_dir))
    )
    assert curve_keys == "desk_id, trade_month" and expiry_keys.startswith("desk_id, ")


def test_model_input_sheet_pushes_down_date_filters_and_prunes_columns(
    spark, sample_dir, plan
):
    plan_text = plan(model.model_input_sheet(spark, sample_dir))
    assert plan_text.count("EqualTo(trade_date,2022-12-16)") == 2
    assert "GreaterThanOrEqual(henry_hub_expiration,2022-12-01)" in plan_text
    assert "LessThanOrEqual(henry_hub_expiration,2022-12-31)" in plan_text
    assert "algonquin" not in plan_text and "zone_g" not in plan_text


@pytest.mark.parametrize(
    "query",
    [prices.hourly_basis, prices.node_hub_hedge_ratio, plants.monthly_capture_price],
)
def test_hub_code_is_never_the_only_shuffle_key(
    spark, sample_dir, plan, setting, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "hub_code" not in get_shuffle_keys(plan(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query", [plants.meter_gaps, plants.shadow_settlement, plants.monthly_capture_price]
)
def test_plant_id_is_never_the_only_shuffle_key(
    spark, sample_dir, plan, setting, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "plant_id" not in get_shuffle_keys(plan(query(spark, sample_dir)))


@pytest.fixture
def task_sizes(setting):
    """Disable auto-broadcast and AQE coalescing; return a function counting rows per partition."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def count_rows_per_partition(df):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
        return collections.Counter(partition_ids.to_pylist()).values()

    return count_rows_per_partition


def test_trailing_performance_avoids_skew_on_long_plant_history(spark, task_sizes):
    report_df = spark.range(40_000).selectExpr(
        "1 AS plant_id",
        "date_from_unix_date(id) AS report_date",
        "1 AS gen_mw",
        "1 AS gen_revenue",
    )
    plants_df = spark.range(2).selectExpr("id AS plant_id", "5 AS capacity_mw")
    sizes = task_sizes(compute_trailing_performance(report_df, plants_df))
    assert sum(sizes) == 40_000 and max(sizes) < sum(sizes) / 4


def test_hourly_basis_avoids_skew_when_plants_share_node_and_hub(spark, task_sizes):
    plants_df = spark.range(600).selectExpr(
        "id AS plant_id", "'N' AS node_code", "'H' AS hub_code"
    )
    prices_df = spark.range(400).selectExpr(
        "explode(array('N', 'H')) AS location_code",
        "timestamp_seconds(id * 3600) AS ts_utc",
        "date_from_unix_date(int(id / 24)) AS price_date",
        "CAST(id AS decimal(18,6)) AS rt_lmp",
    )
    sizes = task_sizes(price_operators.compute_hourly_basis(prices_df, plants_df))
    assert sum(sizes) == 600 * 400 and max(sizes) < sum(sizes) / 4


def test_salted_join_matches_plain_join_and_avoids_skew(spark, task_sizes):
    plants_df = spark.range(20_000).selectExpr(
        "id AS plant_id", "least(id, 3) AS desk_id"
    )
    desk_months_df = spark.range(1, 6).selectExpr(
        "id AS desk_id", "explode(array(7, 8)) AS month"
    )
    result_df = salted_join_plants(desk_months_df, plants_df, ["desk_id"])
    assert values(result_df) == values(plants_df.join(desk_months_df, "desk_id"))
    sizes = task_sizes(result_df)
    assert max(sizes) < sum(sizes) / 4
