"""Tests for reconciling paid revenue with the value of metered output. All data is synthetic."""

import re

from tests.support.compare import values
from tests.support.rows import plant, make_price_record, write_tables
from wattledger.plans.plants import shadow_settlement


def make_dst_end_sheet(plant_id, column, hourly_values):
    """Build a plant's sheet rows for the DST fall-back day, when 01:00 occurs twice."""
    metadata = {
        "source_file": f"plant_{plant_id}",
        "plant_id": plant_id,
        "modified_at": "2022-11-07",
    }
    return [
        {
            **metadata,
            "row_index": i,
            "interval_text": f"2022-11-06 {hour:02}:00:00",
            column: value,
        }
        for i, (hour, value) in enumerate(hourly_values)
    ]


def test_plan_has_no_shuffle_by_hour_and_no_broadcast(spark, sample_dir):
    plan = (
        shadow_settlement(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange hashpartitioning.*clock_hour|Broadcast", plan)


def test_handles_missing_values_null_keys_and_duplicate_plants(spark, tmp_path):
    amounts = [(0, 20), (1, 40), (1, 50), (2, None), (3, 1), (4, 1), (5, 1)]
    outputs = [(0, 2), (1, 1), (1, 2), (2, 1), (3, None), (4, 1), (5, 1)]
    plant_ids = (None, 1, 2, 3, 4)
    prices = {5: 10, 6: 20, 7: 40, 8: 7, 9: 7, 10: None}
    tables = {
        "plants": [
            plant(None),
            plant(1),
            plant(2),
            plant(2),
            plant(3, node_code=None),
            plant(5),
        ],
        "revenue_rows": [
            *(
                row
                for plant_id in plant_ids
                for row in make_dst_end_sheet(plant_id, "amount", amounts)
            ),
            *make_dst_end_sheet(5, "amount", [(0, 1)]),
        ],
        "generation_rows": [
            *(
                row
                for plant_id in plant_ids
                for row in make_dst_end_sheet(plant_id, "metered_output", outputs)
            ),
            *make_dst_end_sheet(5, "metered_output", [(1, 1)]),
        ],
        "price_records": [
            make_price_record(location, f"2022-11-06 {utc_hour:02}:00", rt_lmp)
            for location in ("NODE", None)
            for utc_hour, rt_lmp in prices.items()
        ],
    }
    result_df = shadow_settlement(spark, write_tables(tmp_path, tables)).drop(
        "report_date"
    )
    assert values(result_df) == [(1, 2, 110, 110.0, False), (2, 4, 220, 220.0, False)]
