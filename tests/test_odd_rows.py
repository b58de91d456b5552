"""Tests for null keys, duplicate rows and missing values. All test data is synthetic."""

from tests.support.compare import values
from tests.support.rows import make_quote, make_settlement_rows, table, utc
from wattledger.quality.settlements import build_price_history
from wattledger.sources.tables import build_default_legs


def make_contract_quotes(file_name, modified_at, *prices, desk_id=1):
    """Build settlement file rows with one quote per price, all for the same contract."""
    quotes = [
        make_quote("ad_hub_on_peak", "1/4/2023", "3/1/2023", price) for price in prices
    ]
    return make_settlement_rows(file_name, modified_at, quotes, desk_id)


def collect_versions(spark, rows, *columns):
    history_df = build_price_history(
        table(spark, "settlement_rows", rows), build_default_legs(spark)
    )
    return values(history_df, "desk_id", "version_number", "price", *columns)


def test_only_last_quote_per_file_can_create_a_version(spark):
    rows = [
        *make_contract_quotes("a", "2023-01-05", 9, 1),
        *make_contract_quotes("b", "2023-01-06", 7, 1),
        *make_contract_quotes("c", "2023-01-07", 1, None),
        *make_contract_quotes("d", "2023-01-07", None),
        *make_contract_quotes("d", "2023-01-08", 2),
    ]
    assert collect_versions(spark, rows[::-1] * 2, "source_file", "valid_to") == [
        (1, 1, 1, "a", utc("2023-01-07")),
        (1, 2, None, "c", utc("2023-01-08")),
        (1, 3, 2, "d", None),
    ]


def test_price_history_handles_null_desk_file_and_row_index(spark):
    rows = [
        *make_contract_quotes("a", None, 1, 2, desk_id=None),
        *make_contract_quotes("b", "2023-01-05", 3, desk_id=None),
        *make_contract_quotes(None, None, 4, 5),
        {**make_contract_quotes("c", "2023-01-05", 6, desk_id=2)[0], "row_index": None},
        {**make_contract_quotes("d", "2023-01-06", 7, desk_id=2)[0], "row_index": None},
        *make_contract_quotes("d", "2023-01-06", 8, desk_id=2),
    ]
    assert collect_versions(spark, rows) == [
        (None, 1, 2),
        (None, 2, 3),
        (1, 1, 5),
        (2, 1, None),
        (2, 2, 8),
    ]
