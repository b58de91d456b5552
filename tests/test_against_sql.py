"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.support.ahead import computed_ahead
from tests.support.compare import assert_tables_equal, fetch_arrow_table
from wattledger.plans import (
    curves,
    curves_sql,
    model,
    model_sql,
    plants,
    plants_sql,
    prices,
    prices_sql,
    settlements,
    settlements_sql,
)

STATEMENTS = {
    plants.daily_report: plants_sql.DAILY_REPORT,
    plants.daily_report_backfill: plants_sql.DAILY_REPORT_BACKFILL,
    plants.database_report_upsert: plants_sql.DATABASE_REPORT_UPSERT,
    plants.stream_month_to_date_revenue: plants_sql.MONTHLY_REVENUE,
    plants.latest_mail_attachment: plants_sql.LATEST_MAIL_ATTACHMENT,
    plants.generation_with_daily_peak: plants_sql.GENERATION_WITH_DAILY_PEAK,
    plants.sheet_quarantine: plants_sql.SHEET_QUARANTINE,
    plants.sheet_total_reconciliation: plants_sql.SHEET_TOTAL_RECONCILIATION,
    plants.meter_gaps: plants_sql.METER_GAPS,
    plants.revenue_restatements: plants_sql.REVENUE_RESTATEMENTS,
    plants.missing_report_days: plants_sql.MISSING_REPORT_DAYS,
    plants.shadow_settlement: plants_sql.SHADOW_SETTLEMENT,
    plants.month_to_date_report: plants_sql.MONTH_TO_DATE_REPORT,
    plants.monthly_fleet_rollup: plants_sql.MONTHLY_FLEET_ROLLUP,
    plants.rolling_plant_performance: plants_sql.ROLLING_PLANT_PERFORMANCE,
    plants.top_revenue_days: plants_sql.TOP_REVENUE_DAYS,
    plants.monthly_capture_price: plants_sql.MONTHLY_CAPTURE_PRICE,
    plants.outage_episodes: plants_sql.OUTAGE_EPISODES,
    plants.report_with_gas_price: plants_sql.REPORT_WITH_GAS_PRICE,
    plants.forward_revenue_outlook: plants_sql.FORWARD_REVENUE_OUTLOOK,
    plants.forward_revenue_at_risk: plants_sql.FORWARD_REVENUE_AT_RISK,
    plants.report_upsert_preview: plants_sql.REPORT_UPSERT_PREVIEW,
    prices.price_response_flatten: prices_sql.PRICE_RESPONSE_FLATTEN,
    prices.hourly_basis: prices_sql.HOURLY_BASIS,
    prices.prices_with_daily_range: prices_sql.PRICES_WITH_DAILY_RANGE,
    prices.price_hour_coverage: prices_sql.PRICE_HOUR_COVERAGE,
    prices.negative_price_episodes: prices_sql.NEGATIVE_PRICE_EPISODES,
    prices.monthly_peak_prices: prices_sql.MONTHLY_PEAK_PRICES,
    prices.basis_by_hour_of_day: prices_sql.BASIS_BY_HOUR_OF_DAY,
    prices.node_hub_hedge_ratio: prices_sql.NODE_HUB_HEDGE_RATIO,
    prices.stream_hourly_basis: prices_sql.PAIRED_HOURLY_PRICES,
    prices.stream_daily_price_range: prices_sql.DAILY_PRICE_RANGE,
    prices.stream_price_spike_alerts: prices_sql.PRICE_SPIKE_ALERTS,
    settlements.gas_curves: settlements_sql.GAS_CURVES,
    settlements.power_curves: settlements_sql.POWER_CURVES,
    settlements.gas_curve_backfill: settlements_sql.GAS_CURVE_BACKFILL,
    settlements.power_curve_backfill: settlements_sql.POWER_CURVE_BACKFILL,
    settlements.stream_power_curve_upsert: settlements_sql.POWER_CURVE_BACKFILL,
    settlements.stream_latest_quotes: settlements_sql.LATEST_QUOTES,
    settlements.peak_offpeak_pairs: settlements_sql.PEAK_OFFPEAK_PAIRS,
    settlements.staging_key_check: settlements_sql.STAGING_KEY_CHECK,
    settlements.filled_trade_dates: settlements_sql.FILLED_TRADE_DATES,
    settlements.unmapped_products: settlements_sql.UNMAPPED_PRODUCTS,
    settlements.settlement_price_versions: settlements_sql.SETTLEMENT_PRICE_VERSIONS,
    settlements.curves_as_known: settlements_sql.CURVES_AS_KNOWN,
    settlements.gas_upsert_preview: settlements_sql.GAS_UPSERT_PREVIEW,
    curves.power_csv_export: curves_sql.POWER_CSV_EXPORT,
    curves.database_curve_read: curves_sql.CURVE_CONTROL_TOTALS,
    curves.latest_forward_curves: curves_sql.LATEST_FORWARD_CURVES,
    curves.missing_trade_dates: curves_sql.MISSING_TRADE_DATES,
    curves.curve_coverage: curves_sql.CURVE_COVERAGE,
    curves.stale_price_runs: curves_sql.STALE_PRICE_RUNS,
    curves.desk_price_outliers: curves_sql.DESK_PRICE_OUTLIERS,
    curves.curve_gap_fill: curves_sql.CURVE_GAP_FILL,
    curves.gas_delivered_prices: curves_sql.GAS_DELIVERED_PRICES,
    curves.spark_spreads: curves_sql.SPARK_SPREADS,
    curves.calendar_strip_averages: curves_sql.CALENDAR_STRIP_AVERAGES,
    curves.around_the_clock_curves: curves_sql.AROUND_THE_CLOCK_CURVES,
    curves.curve_daily_changes: curves_sql.CURVE_DAILY_CHANGES,
    curves.front_month_series: curves_sql.FRONT_MONTH_SERIES,
    curves.volatility_term_structure: curves_sql.VOLATILITY_TERM_STRUCTURE,
    curves.ewma_gas_volatility: curves_sql.EWMA_GAS_VOLATILITY,
    curves.gas_power_correlation: curves_sql.GAS_POWER_CORRELATION,
    curves.forward_vs_realized: curves_sql.FORWARD_VS_REALIZED,
    curves.hourly_forward_curve: curves_sql.HOURLY_FORWARD_CURVE,
    model.model_refresh: model_sql.MODEL_REFRESH,
    model.model_publish_replay: model_sql.MODEL_PUBLISH_REPLAY,
    model.model_snapshot_history: model_sql.MODEL_SNAPSHOT_HISTORY,
    model.model_inputs_history: model_sql.MODEL_INPUTS_HISTORY,
    model.model_input_sheet: model_sql.MODEL_INPUT_SHEET,
    model.model_key_data_report: model_sql.MODEL_KEY_DATA_REPORT,
    model.model_curve_digest: model_sql.MODEL_CURVE_DIGEST,
    model.expiry_lookup: model_sql.EXPIRY_LOOKUP,
    model.expiry_roll_audit: model_sql.EXPIRY_ROLL_AUDIT,
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def run_query(query, data_dir):
        return query(spark, data_dirs[data_dir]).toArrow()

    with computed_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, duck, query):
    expected = fetch_arrow_table(duck, STATEMENTS[query])
    assert len(expected) > 0
    assert_tables_equal(results[request.node.name].result(), expected)
