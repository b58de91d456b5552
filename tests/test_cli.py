"""CLI tests, run in the shared test Spark session."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_tables_equal,
    connect,
    fetch_arrow_table,
    values,
)
from tests.support.rows import (
    make_price_response,
    append_stream_file,
    make_message,
    plant,
    make_price_record,
    make_quote,
    write_tables,
)
from tests.support.workbooks import make_plant_workbook, make_settlement_workbook
from wattledger.cli import main
from wattledger.plans import settlements_sql
from wattledger.plans.catalog import QUERIES


def test_workbook_to_report_end_to_end_without_setup(spark, tmp_path):
    rows = [
        make_quote("henry_hub", "12/16/2022", "1/1/2023", 6, "12/28/2022"),
        make_quote("algonquin", "12/16/2022", "1/1/2023", 2),
    ]
    (tmp_path / "inputs").mkdir()
    (tmp_path / "inputs" / "icecleared_gas_today.xlsx").write_bytes(
        make_settlement_workbook(rows)
    )
    workspace_args = ["--workspace", str(tmp_path)]
    date_args = ["--trade-date", "2022-12-16"]

    main(["run", "curves_to_database", *workspace_args])
    main(["run", "curves_to_model", *date_args, *workspace_args])
    main(["run", "sync_database", *workspace_args])
    main(["run", "refresh_model", "--from-database", *date_args, *workspace_args])
    main(["run", "export_model", *workspace_args])
    output_args = ["--output", str(tmp_path / "report"), "--format", "json"]
    main(
        [
            "query",
            "gas_delivered_prices",
            "--data",
            str(tmp_path / "tables"),
            *output_args,
        ]
    )

    (report,) = (tmp_path / "report").glob("*.json")
    assert json.loads(report.read_text())["delivered_price"] == 8
    (sheet,) = (tmp_path / "exports" / "model_sheets").glob("*.csv")
    assert sheet.read_text().endswith("\n0,4,2022-12-16,,,6.000000,,\n")
    assert list((tmp_path / "inputs").iterdir()) == []


@pytest.mark.parametrize(
    "command, written",
    [
        ("daily_report --to-database", "tables/daily_store.parquet"),
        ("backfill_report", "tables/daily_store.parquet"),
        ("load_curves --market gas", "tables/gas_store.parquet"),
        ("backfill_curves --market power", "tables/power_store.parquet"),
        ("stage_csv --market gas", "staging/gas_csv_files"),
        ("upsert_csv --market gas", "tables/gas_store.parquet"),
        ("stream_drop_folders", "ledgers/arrived_files"),
        ("stream_curves --market gas", "tables/gas_store.parquet"),
        ("stream_quotes", "tables/latest_quotes.parquet"),
        ("stream_reports", "tables/daily_store.parquet"),
        ("stream_revenue", "tables/monthly_revenue.parquet"),
        ("stream_basis", "tables/hourly_basis.parquet"),
        ("stream_price_ranges", "tables/daily_price_ranges.parquet"),
        ("stream_alerts --threshold 99.5", "tables/price_alerts.parquet"),
    ],
)
def test_each_job_writes_its_table(spark, awkward_dir, tmp_path, command, written):
    main(["run", *command.split(), "--workspace", str(tmp_path), "--data", awkward_dir])
    rows = values(spark.read.parquet(str(tmp_path / written)))
    assert bool(rows) == written.startswith("tables")


def test_stream_limits_batch_size_and_groups_rows_by_source_file(
    spark, awkward_dir, tmp_path, setting
):
    setting("spark.wattledger.stream.files_per_batch", "1")
    rows = pq.read_table(f"{awkward_dir}/settlement_rows.parquet")
    for part in range(3):
        append_stream_file(
            tmp_path, "settlement_rows", rows.take(list(range(part, len(rows), 3)))
        )
    (tmp_path / "power_store.parquet").symlink_to(f"{awkward_dir}/power_store.parquet")
    workspace_dir = tmp_path / "work"

    main(
        [
            "run",
            "stream_curves",
            "--market=power",
            f"--workspace={workspace_dir}",
            f"--data={tmp_path}",
        ]
    )

    assert len(list(workspace_dir.glob("checkpoints/*/commits/[0-9]"))) == 3
    with connect(awkward_dir) as duck:
        expected = fetch_arrow_table(duck, settlements_sql.POWER_CURVE_BACKFILL)
    stored_df = spark.read.parquet(f"{workspace_dir}/tables/power_store.parquet")
    assert_tables_equal(stored_df.select(expected.column_names), expected)


def test_daily_job_fetches_prices_from_configured_url(spark, tmp_path, setting):
    # Stub the price API with a file named after the only expected request. The credentials are fake.
    request = "lmp?start_date=2023-01-02&end_date=2023-01-02&location_id=HUB"
    body = make_price_response(1, make_price_record("HUB", "2023-01-02 12:00", 42))[
        "response_body"
    ]
    for name in ("lmp", request):
        (tmp_path / name).write_text(body)
    feed_config = {"url": (tmp_path / "lmp").as_uri(), "user": "key", "password": "*"}
    for name, value in (
        feed_config | dict.fromkeys(["start_date", "end_date"], "2023-01-02")
    ).items():
        setting(f"spark.wattledger.prices.{name}", value)
    message = make_message(
        1, "2023-01-03", make_plant_workbook([("2023-01-02 06:00:00", 5)], [])
    )
    data_dir = write_tables(
        tmp_path, {"plants": [plant(node_code="HUB")], "mail_messages": [message]}
    )

    main(
        [
            "run",
            "mail_to_report",
            "--fetch-prices",
            "--workspace",
            f"{data_dir}/work",
            "--data",
            data_dir,
        ]
    )

    report_df = spark.read.parquet(f"{data_dir}/work/tables/daily_store.parquet")
    assert values(report_df, "gen_revenue", "lmp_max") == [(5, 42)]


def test_job_reports_quarantined_files(spark, tmp_path, capsys):
    (tmp_path / "inputs").mkdir()
    (tmp_path / "inputs" / "icecleared_gas_today.xlsx").touch()
    main(["run", "load_curves", "--market", "gas", "--workspace", str(tmp_path)])
    assert (
        "gas_files set aside so far: 1, such as: missing or empty"
        in capsys.readouterr().out
    )


def test_query_accepts_parameters_as_options(spark, awkward_dir, capsys):
    main(
        [
            "query",
            "model_input_sheet",
            "--data",
            awkward_dir,
            "--trade-date",
            "2022-12-29",
        ]
    )
    assert "2022-12-29" in capsys.readouterr().out


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "command", ["run load_curves --market oil", "run curves_to_model"]
)
def test_rejects_invalid_or_missing_option(tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        main([*command.split(), "--workspace", str(tmp_path)])
