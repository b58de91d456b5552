"""Test reports and data quality checks on small inputs against hand-calculated results.

2 January 2023 is a Monday, on which local time is six hours behind UTC. February 2023 has 320 peak
and 352 off-peak hours.
"""

import datetime as dt
import math
from functools import partial

import pytest

from tests.support.ahead import computed_ahead
from tests.support.compare import values
from tests.support.rows import (
    day,
    plant,
    make_price_record,
    make_quote,
    make_settlement_rows,
    write_tables,
)
from wattledger.plans.catalog import QUERIES

FEB, MAR, APR = (day(f"2023-0{month}-01") for month in (2, 3, 4))
HOUR, LN2 = dt.timedelta(hours=1), math.log(2)
FALLING_PRICES = [90, None, 30, 25, *[22] * 18]


def january_date(day_of_year):
    return dt.date(2022, 12, 31) + dt.timedelta(day_of_year)


def make_report_row(day_of_year, plant_id=1, **measures):
    return {"plant_id": plant_id, "report_date": january_date(day_of_year), **measures}


def make_curve_row(day_of_year, strip=FEB, desk_id=1, **legs):
    return {
        "desk_id": desk_id,
        "trade_date": january_date(day_of_year),
        "strip": strip,
        **legs,
    }


def make_henry_hub_row(day_of_year, price, strip=FEB, expires=27, **kwargs):
    return make_curve_row(
        day_of_year,
        strip,
        henry_hub=price,
        henry_hub_expiration=january_date(expires),
        **kwargs,
    )


def make_houston_hub_row(day_of_year, on_peak, off_peak, strip=FEB):
    return make_curve_row(
        day_of_year,
        strip,
        houston_hub_on_peak_rt=on_peak,
        houston_hub_off_peak_rt=off_peak,
    )


def sheet(column, *rows, name="a"):
    """Build plant sheet rows. An integer time is an offset in hours from the start of 2 January."""
    file_metadata = {"source_file": name, "plant_id": 1, "modified_at": "2023-02-01"}
    start = dt.datetime(2023, 1, 2)
    return [
        {**file_metadata, "row_index": i, column: value}
        | {"interval_text": str(start + time * HOUR) if isinstance(time, int) else time}
        for i, (time, value) in enumerate(rows)
    ]


def make_hourly_prices(location, *lmps):
    """Build hourly price records starting at local midnight on 2 January."""
    return [
        make_price_record(location, f"2023-01-02 {hour:02}:00", lmp)
        for hour, lmp in enumerate(lmps, 6)
    ]


def make_gas_settlement_rows(arrival_day, *quotes):
    rows = [
        make_quote("henry_hub", trade_date, strip, price)
        for trade_date, strip, price in quotes
    ]
    return make_settlement_rows(
        f"icecleared_gas{arrival_day}", str(january_date(arrival_day)), rows
    )


paid = partial(sheet, "amount")
output = partial(sheet, "metered_output")

HUB_AND_NODE_TABLES = {
    "plants": [plant()],
    "price_records": make_hourly_prices("HUB", 10, 20)
    + make_hourly_prices("NODE", 12, 28),
}
HOUSTON_PLANT_TABLES = {
    "plants": [plant(hub_code="HB_HOUSTON", desk_id=1)],
    "daily_store": [
        make_report_row(1, gen_mw=1, basis=-2),
        make_report_row(2, gen_mw=3),
    ],
}

# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    "month_to_date_report": (
        {
            "daily_store": [
                make_report_row(30, gen_revenue=10, gen_mw=2, basis=1.0),
                make_report_row(31, gen_mw=3, basis=4.0),
                make_report_row(32, gen_revenue=7, gen_mw=0),
            ]
        },
        "report_date days_reported mtd_revenue mtd_mw mtd_realized mtd_basis",
        [
            (january_date(30), 1, 10, 2, 5, 1),
            (january_date(31), 2, 10, 5, 2, 2.5),
            (FEB, 1, 7, 0, None, None),
        ],
    ),
    "monthly_fleet_rollup": (
        {
            "plants": [plant(technology="wind")],
            "daily_store": [
                make_report_row(1, gen_mw=4),
                make_report_row(2, gen_mw=6),
                make_report_row(1, 9, gen_mw=5),
            ],
        },
        "grain hub_code technology plant_count gen_mw",
        [
            ("hub", "HUB", "(All)", 1, 10),
            ("hub", "unknown", "(All)", 1, 5),
            ("month", "(All)", "(All)", 2, 15),
            ("technology", "HUB", "wind", 1, 10),
            ("technology", "unknown", "unknown", 1, 5),
        ],
    ),
    "rolling_plant_performance": (
        {
            "plants": [plant(capacity_mw=2)],
            "daily_store": [
                make_report_row(1, gen_mw=24),
                make_report_row(30, gen_mw=48),
                make_report_row(31),
            ],
        },
        "report_date metered_days mw_30d capacity_factor",
        [
            (january_date(1), 1, 24, 0.5),
            (january_date(30), 2, 72, 0.75),
            (january_date(31), 1, 48, 1),
        ],
    ),
    "top_revenue_days": (
        {
            "daily_store": [
                make_report_row(i, gen_revenue=v)
                for i, v in enumerate([5, 5, None, -2], 1)
            ]
        },
        "day_rank report_date revenue_share",
        [
            (1, january_date(1), 5 / 8),
            (2, january_date(2), 5 / 8),
            (3, january_date(4), -2 / 8),
        ],
    ),
    "monthly_capture_price": (
        {**HUB_AND_NODE_TABLES, "generation_rows": output((0, 1), (1, 3), (2, 99))},
        "priced_hours gen_mw hub_mean hub_capture node_capture",
        [(2, 4, 15, 70 / 4, 96 / 4)],
    ),
    "outage_episodes": (
        {"generation_rows": output((20, 0), (30, None), (36, 0), (37, 1), (38, 0))},
        "readings resumed_at",
        [(2, dt.datetime(2023, 1, 3, 13))],
    ),
    "report_with_gas_price": (
        {
            "plants": [plant(desk_id=1)],
            "daily_store": [make_report_row(5), make_report_row(8, lmp_realized=30.0)],
            "gas_store": [
                make_henry_hub_row(6, 4, expires=5),
                make_henry_hub_row(6, 3, MAR),
                make_henry_hub_row(9, 2),
            ],
        },
        "henry_hub age_days implied_heat_rate",
        [(None, None, None), (3, 2, 10)],
    ),
    "forward_revenue_outlook": (
        {
            **HOUSTON_PLANT_TABLES,
            "power_store": [
                make_houston_hub_row(2, 9, 9),
                make_houston_hub_row(3, 42, 21),
            ],
        },
        "expected_mw expected_price expected_revenue",
        [(56, 20 + 11 - 2, 56 * 29)],
    ),
    "forward_revenue_at_risk": (
        HOUSTON_PLANT_TABLES
        | {
            "power_store": [
                make_houston_hub_row(i, v, v) for i, v in enumerate(FALLING_PRICES)
            ]
        },
        "plant_count scenarios expected_revenue value_at_risk expected_shortfall",
        [(1, 21, 56 * 20, 56 * 3, 56 * 4)],
    ),
    "missing_report_days": (
        {"daily_store": [make_report_row(1), make_report_row(4), make_report_row(5)]},
        "first_missing last_missing missing_days",
        [(january_date(2), january_date(3), 2)],
    ),
    "sheet_quarantine": (
        {
            "revenue_rows": paid(
                ("(All)", 1), (None, 1), ("(All)", 1), ("noon", None), (0, None)
            )
        },
        "row_index reason rejects_file",
        [
            (1, "blank_time", False),
            (2, "misplaced_total", True),
            (3, "bad_time", True),
            (4, "missing_value", False),
        ],
    ),
    "sheet_total_reconciliation": (
        {
            "revenue_rows": paid(
                ("(All)", 3.01), (0, 1), (0, 2), (1, None), ("note", 50)
            ),
            "generation_rows": output(("(All)", 3.02), (0, 3))
            + output((0, 1), name="b"),
        },
        "verdict intervals interval_total",
        [("match", 3, 3), ("mismatch", 1, 3), ("no_total", 1, 1)],
    ),
    "meter_gaps": (
        {
            "plants": [plant()],
            "generation_rows": output((0, 1), (1, None), (3, 0), (22, 1)),
        },
        "gap_start missing_intervals",
        [
            (dt.datetime(2023, 1, 2, hour), count)
            for hour, count in ((1, 2), (4, 18), (23, 1))
        ],
    ),
    "revenue_restatements": (
        {
            "revenue_rows": paid((0, 5))
            + paid((0, 2), (1, 3), name="b")
            + paid((0, 9), name="c")
        },
        "version_number previous_file revenue_change",
        [(3, "b", 4)],
    ),
    "shadow_settlement": (
        HUB_AND_NODE_TABLES
        | {
            "generation_rows": output((0, 1), (1, 3)),
            "revenue_rows": paid((0, 9), (1, 90)),
        },
        "hours_compared paid_revenue expected_revenue disputed",
        [(2, 99, 96, True)],
    ),
    "report_upsert_preview": (
        {
            "revenue_rows": paid((0, 5), (24, 7), (48, 11)),
            "daily_store": [
                make_report_row(report_day, gen_revenue=5) for report_day in (1, 2, 40)
            ]
            + [make_report_row(3, gen_revenue=6, gen_mw=1, basis=0.0)],
        },
        "inserted updated unchanged untouched erased_values revenue_change",
        [(1, 1, 1, 1, 2, 12)],
    ),
    "price_hour_coverage": (
        {
            "price_records": make_hourly_prices("HUB", 1, None)
            + [make_price_record("HUB", "2023-03-13 01:00", 1)]
        },
        "expected_hours priced_hours null_prices misdated complete",
        [(23, 1, 0, 1, False), (24, 1, 1, 0, False)],
    ),
    "negative_price_episodes": (
        {"price_records": make_hourly_prices("HUB", -1, -4, 0, -2, None, -3)},
        "negative_hours min_lmp mean_lmp",
        [(1, -3, -3), (1, -2, -2), (2, -4, -2.5)],
    ),
    "monthly_peak_prices": (
        {"price_records": make_hourly_prices("HUB", *[None] * 5, 10, 20, 60)},
        "peak_hours off_peak_hours peak_lmp off_peak_lmp all_hours_lmp",
        [(2, 1, 40, 10, 30)],
    ),
    "basis_by_hour_of_day": (
        HUB_AND_NODE_TABLES,
        "clock_hour median_basis",
        [(0, 2), (1, 8)],
    ),
    "node_hub_hedge_ratio": (
        HUB_AND_NODE_TABLES,
        "hedge_ratio intercept r_squared",
        [(1.6, -4, 1)],
    ),
    "staging_key_check": (
        {
            "settlement_rows": make_gas_settlement_rows(
                3,
                (None, "2/1/2023", 1),
                ("1/2/2023", "2023-02-01", 1),
                ("1/2/2023", "Cal 24", 1),
            )
        },
        "first_row strip problem row_count",
        [(0, FEB, "repeated_key", 2), (2, None, "missing_key", 1)],
    ),
    "unmapped_products": (
        {
            "settlement_rows": [
                row | {"hub": " HENRY"}
                for row in make_gas_settlement_rows(3, *[("", "", 1)] * 2)
            ]
        },
        "hub row_count file_count suggested_leg",
        [(" HENRY", 2, 1, "henry_hub")],
    ),
    "settlement_price_versions": (
        {
            "settlement_rows": [
                make_gas_settlement_rows(i, ("1/2/2023", "2/1/2023", v))[0]
                for i, v in enumerate([4, 4, None], 3)
            ]
        },
        "version_number price source_file",
        [(1, 4, "icecleared_gas3"), (2, None, "icecleared_gas5")],
    ),
    "curves_as_known": (
        {
            "settlement_rows": [
                make_gas_settlement_rows(
                    arrival_day, (f"1/{trade_day}/2023", "2/1/2023", arrival_day)
                )[0]
                for arrival_day, trade_day in ((6, 5), (9, 4), (11, 5))
            ]
        },
        "trade_date price",
        [(january_date(5), 6)],
    ),
    "gas_upsert_preview": (
        {
            "settlement_rows": make_gas_settlement_rows(
                3, *(("1/2/2023", f"{month}/1/2023", 4) for month in (2, 3, 5))
            ),
            "gas_store": [
                make_curve_row(2, henry_hub=4),
                make_curve_row(2, MAR, algonquin=1),
                make_curve_row(2, APR),
            ]
            + [make_curve_row(3)],
        },
        "inserted updated unchanged untouched erased_prices",
        [(1, 1, 1, 1, 1)],
    ),
    "missing_trade_dates": (
        {
            "gas_store": [make_curve_row(2), make_curve_row(4)],
            "power_store": [make_curve_row(3), make_curve_row(4)],
        },
        "market trade_date last_loaded",
        [("gas", january_date(3), january_date(2)), ("power", january_date(2), None)],
    ),
    "curve_coverage": (
        {"gas_store": [make_henry_hub_row(2, 0), make_henry_hub_row(2, -1, APR)]},
        "priced_strips last_strip holes",
        [*[(0, None, 0)] * 5, (2, APR, 1)],
    ),
    "stale_price_runs": (
        {
            "gas_store": [
                make_henry_hub_row(i, v)
                for i, v in enumerate([3, 3, None, 3, 3, 3, 4, 4, 4, 4], 1)
            ]
        },
        "first_date last_date observations",
        [(january_date(1), january_date(6), 5)],
    ),
    "desk_price_outliers": (
        {
            "gas_store": [
                make_henry_hub_row(2, v, desk_id=i)
                for i, v in enumerate([2.94, 3.5, 4.5, 5.05])
            ]
        },
        "desk_id median_price desks",
        [(0, 4, 4)],
    ),
    "curve_gap_fill": (
        {"gas_store": [make_henry_hub_row(2, 0), make_henry_hub_row(2, 59, APR)]},
        "strip left_strip right_strip filled_price",
        [(MAR, FEB, APR, 28)],
    ),
    "gas_delivered_prices": (
        {"gas_store": [make_henry_hub_row(2, 3, algonquin=2, nwp_rockies=-4)]},
        "leg delivered_price is_cheapest",
        [("algonquin", 5, False), ("nwp_rockies", -1, True)],
    ),
    "spark_spreads": (
        {
            "gas_store": [make_henry_hub_row(2, 5, tgp_z4_200l=-1)],
            "power_store": [make_curve_row(2, ad_hub_on_peak=50)],
        },
        "gas_price spark_spread implied_heat_rate",
        [(4, 22, 12.5)],
    ),
    "calendar_strip_averages": (
        {"gas_store": [make_henry_hub_row(2, 0), make_henry_hub_row(2, 59, MAR)]},
        "priced_strips complete mean_price",
        [(2, False, 31)],
    ),
    "around_the_clock_curves": (
        {"power_store": [make_houston_hub_row(2, 42, 21)]},
        "power_hub peak_hours off_peak_hours all_hours_price",
        [("houston_hub_rt", 320, 352, 31)],
    ),
    "curve_daily_changes": (
        {
            "gas_store": [
                make_henry_hub_row(2, -2),
                make_henry_hub_row(3, None),
                make_henry_hub_row(4, 0),
                make_henry_hub_row(5, 1),
            ]
        },
        "previous_date price_change relative_change",
        [(None, None, None), (january_date(2), 2, 1), (january_date(4), 1, None)],
    ),
    "front_month_series": (
        {
            "gas_store": [
                make_henry_hub_row(27, 3),
                make_henry_hub_row(27, 5, MAR, 55),
                make_henry_hub_row(30, 3),
                make_henry_hub_row(30, 6, MAR, 55),
            ]
        },
        "price rolled roll_gap adjusted_price",
        [(3, False, 0, 5), (6, True, 2, 6)],
    ),
    "volatility_term_structure": (
        {
            "gas_store": [
                make_henry_hub_row(2, 1),
                make_henry_hub_row(3, 2),
                make_henry_hub_row(4, -5),
                make_henry_hub_row(5, 1),
            ]
        },
        "months_ahead return_count volatility",
        [(1, 2, LN2 * math.sqrt(2 * 252))],
    ),
    "ewma_gas_volatility": (
        {
            "gas_store": [
                make_henry_hub_row(2, 1),
                make_henry_hub_row(3, 2),
                make_henry_hub_row(4, 2),
            ]
        },
        "trade_date volatility",
        [
            (january_date(3), LN2 * math.sqrt(252)),
            (january_date(4), LN2 * math.sqrt(0.94 * 252)),
        ],
    ),
    "gas_power_correlation": (
        {
            "gas_store": [
                make_henry_hub_row(2, 1),
                make_henry_hub_row(3, 2),
                make_henry_hub_row(4, 5),
            ],
            "power_store": [
                make_curve_row(i, zone_g_on_peak=v)
                for i, v in enumerate([9, 19, 25], 2)
            ],
        },
        "pairs correlation slope",
        [(2, -1, -2)],
    ),
    "forward_vs_realized": (
        {
            "power_store": [
                make_houston_hub_row(i, 9, v, january_date(1))
                for i, v in enumerate([50, 40, 99], -1)
            ],
            "price_records": make_hourly_prices("HB_HOUSTON", 10, 20),
        },
        "leg forward_price realized_hours premium",
        [("houston_hub_off_peak_rt", 40, 2, 25)],
    ),
    "hourly_forward_curve": (
        {
            "power_store": [make_houston_hub_row(2, 42, 21)],
            "price_records": make_hourly_prices("HB_HOUSTON", 10, 20),
        },
        "is_peak price",
        [(False, 16)] * 28
        + [(False, 21)] * 296
        + [(False, 26)] * 28
        + [(True, 42)] * 320,
    ),
    "model_curve_digest": (
        {
            "gas_store": [
                make_henry_hub_row(2, 3, MAR),
                make_henry_hub_row(3, 9),
                make_henry_hub_row(3, 5, MAR),
                make_henry_hub_row(3, 99, january_date(400)),
            ]
        },
        "priced_strips year_price front_price mean_move",
        [(1, 3, 3, None), (2, 7, 9, 2)],
    ),
    "expiry_roll_audit": (
        {
            "gas_store": [
                make_henry_hub_row(27, 3),
                make_henry_hub_row(30, 4),
                make_henry_hub_row(31, 5, MAR, 55),
            ]
        },
        "trade_date dropped_price dropped_live",
        [(january_date(30), 4, False), (january_date(31), 5, True)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_query(name):
        data_dir = tmp_path_factory.mktemp(name, numbered=False)
        write_tables(data_dir, CASES[name][0])
        (data_dir / "curve_legs.parquet").unlink()
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with computed_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(request, results, name):
    _, columns, expected = CASES[name]
    actual = values(results[request.node.name].result(), *columns.split())
    actual_approx = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in actual
    ]
    assert actual_approx == expected
