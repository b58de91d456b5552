"""Check that file-reading queries match simple reference readers followed by SQL."""

import pytest

from tests.support import plain_readers as plain
from tests.support.compare import assert_tables_equal, fetch_arrow_table, values
from wattledger.config import MARKETS
from wattledger.plans import (
    model,
    model_sql,
    plants,
    plants_sql,
    settlements,
    settlements_sql,
)


def test_mail_sheet_scan(spark, duck, data_dir):
    expected = {
        (message["message_id"], sheet, row_index, *row)
        for message in fetch_arrow_table(duck, "FROM mail_messages").to_pylist()
        for sheet, rows in plain.read_attachment_sheets(message).items()
        for row_index, row in rows.items()
    }
    assert_rows_equal(plants.mail_sheet_scan(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, newest_only",
    [(plants.daily_report_from_mail, True), (plants.stream_daily_report, False)],
)
def test_reports_from_mail(spark, duck, data_dir, query, newest_only):
    plain.use_mail_as_backlog(duck, newest_only)
    expected = fetch_arrow_table(duck, plants_sql.DAILY_REPORT_BACKFILL)
    assert values(expected) != values(fetch_arrow_table(duck, "FROM daily_store"))
    assert_tables_equal(query(spark, data_dir), expected)


def test_settlement_workbook_scan(spark, duck, data_dir):
    plain.use_pending_workbooks_as_backlog(duck)
    actual = settlements.settlement_workbook_scan(spark, data_dir)
    assert_tables_equal(
        actual, fetch_arrow_table(duck, "FROM settlement_rows").select(actual.columns)
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (settlements.gas_curve_load, settlements_sql.GAS_CURVE_BACKFILL),
        (settlements.power_curve_load, settlements_sql.POWER_CURVE_BACKFILL),
        (settlements.stream_gas_curve_upsert, settlements_sql.GAS_CURVE_BACKFILL),
    ],
    ids=["gas", "power", "gas stream"],
)
def test_curve_loads(spark, duck, data_dir, query, statement):
    plain.use_pending_workbooks_as_backlog(duck)
    assert_tables_equal(query(spark, data_dir), fetch_arrow_table(duck, statement))


def test_curves_to_model_run(spark, duck, data_dir):
    plain.use_pending_workbooks_as_backlog(duck)
    plain.replace_view(
        duck, "gas_store", fetch_arrow_table(duck, settlements_sql.GAS_CURVE_BACKFILL)
    )
    plain.replace_view(
        duck,
        "power_store",
        fetch_arrow_table(duck, settlements_sql.POWER_CURVE_BACKFILL),
    )
    assert_tables_equal(
        model.curves_to_model_run(spark, data_dir),
        fetch_arrow_table(duck, model_sql.MODEL_REFRESH),
    )


def test_stream_drop_folder_ingest(spark, duck, data_dir):
    expected = {
        (file["source_file"], file["desk_id"], market, len(file["file_bytes"]))
        + (rows is not None, len(rows or ()))
        for file, market, rows in plain.read_pending_workbooks(duck)
    }
    assert_rows_equal(settlements.stream_drop_folder_ingest(spark, data_dir), expected)


def test_drop_folder_archive(spark, duck, data_dir):
    plain.use_pending_workbooks_as_backlog(duck)
    outcomes = {
        file["source_file"]: ("rejected" if rows is None else "loaded", 0)
        for file, _, rows in plain.read_pending_workbooks(duck)
    }
    for market in MARKETS:
        count_sql = f"""WITH {settlements_sql.new_curve_rows_sql(market)}
            SELECT source_file, count(strip)
            FROM (SELECT DISTINCT source_file FROM kept) LEFT JOIN wide USING (source_file)
            GROUP BY source_file"""
        for name, count in duck.sql(count_sql).fetchall():
            outcomes[name] = ("loaded" if count else "rejected", count)
    expected = set()
    for name, desk_id in duck.sql(
        "SELECT source_file, desk_id FROM drop_files"
    ).fetchall():
        outcome, count = outcomes.get(name, ("ignored", 0))
        default_dir = "already_scrubbed" if name.startswith("icecleared_") else "inputs"
        expected.add(
            (
                name,
                desk_id,
                outcome,
                count,
                "quarantine" if outcome == "rejected" else default_dir,
            )
        )
    assert_rows_equal(settlements.drop_folder_archive(spark, data_dir), expected)


def test_gas_csv_load(spark, duck, data_dir):
    expected = {
        (file["source_file"], key, file["desk_id"], *fields)
        for file in fetch_arrow_table(duck, "FROM drop_files").to_pylist()
        if file["source_file"].startswith("gas_data")
        and file["source_file"].endswith(".csv")
        for key, *fields in plain.read_gas_csv(file["file_bytes"])
    }
    assert_rows_equal(settlements.gas_csv_load(spark, data_dir), expected)


def test_gas_csv_upsert(spark, duck, data_dir):
    expected = {
        row[:3]: (*row, None)
        for row in values(fetch_arrow_table(duck, "FROM gas_store"))
    }
    csv_files_sql = """FROM drop_files WHERE source_file GLOB 'gas_data*.csv'
        ORDER BY modified_at, source_file"""
    for file in fetch_arrow_table(duck, csv_files_sql).to_pylist():
        lines = plain.read_gas_csv(file["file_bytes"])
        if all(
            a and b and key == f"{a:%-m/%-d/%Y}-{b:%-m/%-d/%Y}"
            for key, a, b, *_ in lines
        ):
            rows = [
                (file["desk_id"], *fields, key, file["source_file"])
                for key, *fields in lines
            ]
            expected |= {row[:3]: row for row in rows}
    assert_rows_equal(
        settlements.gas_csv_upsert(spark, data_dir), set(expected.values())
    )


def test_database_curve_upsert(spark, duck, data_dir):
    plain.use_pending_workbooks_as_backlog(duck)
    actual = settlements.database_curve_upsert(spark, data_dir).toArrow()
    duck.register("found", actual)
    statements = (
        settlements_sql.GAS_CURVE_BACKFILL,
        settlements_sql.POWER_CURVE_BACKFILL,
    )
    for market, statement in zip(("gas", "power"), statements):
        expected = fetch_arrow_table(duck, statement)
        market_sql = f"FROM found WHERE market = '{market}'"
        assert_tables_equal(
            fetch_arrow_table(duck, market_sql).select(expected.column_names), expected
        )
        inserted = fetch_arrow_table(duck, f"{market_sql} AND change_kind = 'inserted'")
        assert len(inserted) == len(expected) - len(
            fetch_arrow_table(duck, f"FROM {market}_store")
        )


def test_mail_to_report_run(spark, duck, data_dir):
    plain.use_mail_as_backlog(duck, newest_only=True)
    plain.replace_view(
        duck, "daily_store", fetch_arrow_table(duck, plants_sql.DAILY_REPORT_BACKFILL)
    )
    assert_tables_equal(
        plants.mail_to_report_run(spark, data_dir),
        fetch_arrow_table(duck, plants_sql.REPORT_LINES),
    )


def assert_rows_equal(actual, expected):
    rows = values(actual)
    assert set(rows) == expected
    assert len(rows) == len(expected) > 0
