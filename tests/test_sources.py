"""Tests for the workbook, drop folder, mail, CSV and JSON sources. Malformed inputs are synthetic."""

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest

from tests.support.compare import values
from tests.support.rows import (
    make_drop_file,
    to_local_path,
    make_message,
    make_quote,
    table,
    utc,
)
from tests.support.workbooks import (
    NOT_AVAILABLE,
    SETTLEMENT_HEADERS,
    RawCell,
    make_settlement_workbook,
    make_workbook,
)
from wattledger.config import GAS, MODEL_COLUMNS, POWER
from wattledger.sinks.ledgers import read_quarantine
from wattledger.sources import mail
from wattledger.sources.curve_csv import find_rejected_csv_files, scan_curve_csv
from wattledger.sources.drop_folder import DropFolder
from wattledger.sources.price_answers import flatten_responses
from wattledger.sources.tables import (
    ParquetCatalog,
    get_model_columns,
    build_default_legs,
)
from wattledger.sources.workbooks import (
    SheetSpec,
    scan_settlement_workbooks,
    scan_workbooks,
)
from wattledger.streaming.runner import process_available_batches

SHEET = SheetSpec("Data", {"label": "Label"}, {"amount": "Amount"}, keeps_time=True)


def scan_workbook_bytes(spark, *contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file int, file_bytes binary"
    )
    return scan_workbooks(files_df, [SHEET])


@pytest.mark.parametrize(
    "options", [{}, {"inline": True}, {"date_format": "[$-409]d-mmm;@"}]
)
def test_parses_all_cell_types(spark, options):
    padding = [None] * 27
    cells = [
        (" <kept> ", "1.0000005E0"),
        (
            dt.datetime(2022, 12, 31, 23, 59, 59, 700_000),
            RawCell("><f>SUM(A1)</f><v>-2.5E-6</v>"),
        ),
        (None, NOT_AVAILABLE),
        (
            RawCell('t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r></is>'),
            RawCell('t="b"><v>1</v>'),
        ),
        (RawCell('t="str"><f>A1</f><v>formula</v>'), RawCell("><f>SUM(A1)</f>")),
        (NOT_AVAILABLE, 1.0000005),
        ("", None),
        (12, 1e15),
    ]
    rows = [
        (amount, *padding, label, "other")
        for label, amount in [("Label", "Amount"), *cells]
    ]
    result_df = scan_workbook_bytes(
        spark, make_workbook({"Cover": [["title"]], "Data": rows}, **options)
    )
    assert values(result_df, "row_index", "label", "amount") == [
        (0, " <kept> ", None),
        (1, "2023-01-01 00:00:00", Decimal("-0.000003")),
        (3, "rich", None),
        (4, "formula", None),
        (5, None, Decimal("1.000001")),
        (6, "", None),
        (7, "12", None),
    ]


def test_handles_1904_date_system_and_date_like_number_formats(spark):
    sheets = {"Data": [("Label", "Amount"), (RawCell('s="1"><v>1</v>'), 1)]}
    workbook_1904 = make_workbook(sheets, properties='<workbookPr date1904="1"/>')
    non_date_workbook = make_workbook(sheets, date_format="[Red]0 &quot;days&quot;")
    assert values(
        scan_workbook_bytes(spark, workbook_1904, non_date_workbook), "label"
    ) == [("1",), ("1904-01-02 00:00:00",)]


def test_unreadable_workbook_returns_rejection_reason_and_no_data_rows(spark):
    valid_rows = [("Label", "Amount"), ("a", 1)]
    reason_by_content = {
        None: "missing or empty file",
        b"": "missing or empty file",
        b"<html>Signed out</html>": "not a complete",
        make_workbook({"Data": valid_rows})[:-9]: "not a complete",
        make_workbook(
            {"Data": [*valid_rows, ("b", RawCell("><v>2"))]}
        ): "not a complete",
        make_workbook(
            {"Data": [*valid_rows, (RawCell('t="s"><v>99</v>'), 2)]}
        ): "not a complete",
        make_workbook({"data": valid_rows}): "no sheet 'Data'",
        make_workbook({"Data": [("Label", "amount")]}): "no header 'Amount'",
        make_workbook({"Data": [(), *valid_rows]}): "no header 'Label'",
        make_workbook({"Data": []}): "no header 'Label'",
    }
    actual = values(scan_workbook_bytes(spark, *reason_by_content), "file", "reason")
    for (_, reason), expected in zip(actual, reason_by_content.values(), strict=True):
        assert reason.startswith(expected)


def test_expiration_header_is_optional_only_for_power_files(spark):
    content = make_settlement_workbook(
        [("d", "h", "p", "s", 1)], SETTLEMENT_HEADERS[:5]
    )
    names = [
        "icecleared_gas1",
        "icecleared_power1",
        "ICECLEARED_GAS2",
        "Copy of icecleared_gas1",
    ]
    files_df = table(
        spark,
        "drop_files",
        [make_drop_file(name, "2023-01-01", content) for name in names],
    )
    assert values(scan_settlement_workbooks(files_df, POWER), "price", "reason") == [
        (1, None)
    ]
    ((reason,),) = values(scan_settlement_workbooks(files_df, GAS), "reason")
    assert "EXPIRATION DATE" in reason


def test_manually_added_files_keep_name_and_modification_time(space):
    inputs_dir = to_local_path(space.path("inputs"))
    for name in (
        "a+%41.xlsx",
        "desk_id=7/b",
        "desk_id=7/.unfinished",
        "old/c",
        "desk_id=7/old/d",
    ):
        (inputs_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (inputs_dir / name).touch()
        os.utime(inputs_dir / name, (0, utc("2023-01-02 03:04:05").timestamp()))
    assert values(
        DropFolder(space).listing(space), "desk_id", "source_file", "modified_at"
    ) == [
        (0, "a+%41.xlsx", utc("2023-01-02 03:04:05")),
        (7, "b", utc("2023-01-02 03:04:05")),
    ]


def test_lists_shards_in_bounded_batches_and_reports_misplaced_files(
    space, monkeypatch
):
    monkeypatch.setattr("wattledger.files._ENTRIES_PER_BATCH", 2)
    inputs_dir = to_local_path(space.path("inputs"))
    valid_paths = [f"desk_id=7/shard=a/{i}" for i in range(5)] + ["shard=b/5"]
    misplaced_paths = [
        "desk_id=7/old/d",
        "desk_id=7/x/y/z",
        "desk_id=x/e",
        "old/c",
        os.fsdecode(b"\xff"),
    ]
    for name in valid_paths + misplaced_paths:
        (inputs_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (inputs_dir / name).touch()
    actual = values(DropFolder(space).listing(space), "source_file", "desk_id")
    assert actual == [(str(i), 7 if i < 5 else 0) for i in range(6)]
    expected_paths = [
        "desk_id=7/old/d",
        "desk_id=7/x/y",
        "desk_id=x/e",
        "old/c",
        "\ufffd",
    ]
    quarantined = values(read_quarantine(space, "misplaced_files"), "path")
    assert quarantined == [(f"inputs/{path}",) for path in expected_paths]


def test_delivered_files_round_trip_with_any_file_name(spark, space, monkeypatch):
    monkeypatch.setattr("wattledger.files._BYTES_PER_BATCH", 4)
    names = [
        "",
        ".",
        "..",
        "../../x",
        "a\nb.c.gz",
        "_x:y",
        "ñ +%2F",
        "a@0000000000000001.b",
    ]
    timestamps = ["1969-12-31 23:59:59.999999", "2023-01-02 03:04:05.000006"]
    rows = [
        make_drop_file(name, modified_at, name.encode(), -3)
        for name in names
        for modified_at in timestamps
    ]
    folder = DropFolder(space)
    files_df = table(spark, "drop_files", rows)
    folder.deliver(files_df)
    assert values(folder.read(folder.listing(space)), *files_df.columns) == values(
        files_df
    )


def test_no_matching_files_returns_empty_result_with_same_schema(spark, space):
    folder = DropFolder(space)
    empty_df = folder.settlement_rows(folder.listing(space), GAS)
    content = make_settlement_workbook(
        [make_quote("henry_hub", "1/2/2023", "2/1/2023", 4)]
    )
    folder.deliver(
        table(
            spark,
            "drop_files",
            [make_drop_file("icecleared_gas", "2023-01-02", content)],
        )
    )
    populated_df = folder.settlement_rows(folder.listing(space), GAS)
    assert (empty_df.count(), populated_df.count()) == (0, 1)
    assert empty_df.schema == populated_df.schema


@pytest.mark.parametrize("at_once", [1, 100])
def test_selects_latest_message_even_without_attachment(
    spark, space, monkeypatch, at_once
):
    monkeypatch.setattr(mail, "_IDS_PER_BROADCAST", at_once)
    messages = [
        make_message(9, None, b"undated"),
        make_message(1, "2023-01-02", b"tied"),
        make_message(2, "2023-01-02", b"chosen"),
        make_message(3, "2023-01-01", b"older", folder="IN"),
        make_message(4, "2023-01-02", None, folder="IN", attachments=[]),
        make_message(5, None, b"same file name", folder="other"),
    ]
    latest_df = mail.get_latest_attachments(table(spark, "mail_messages", messages))
    content_by_id = {
        message_id: path and to_local_path(space.path(path)).read_bytes()
        for message_id, path in values(
            mail.save_attachments(space, latest_df), "message_id", "path"
        )
    }
    assert content_by_id == {2: b"chosen", 4: None, 5: b"same file name"}


def answers(spark, bodies):
    rows = [{"response_id": i, "response_body": body} for i, body in enumerate(bodies)]
    return flatten_responses(table(spark, "price_responses", rows))


def test_malformed_response_returns_no_partial_records(spark):
    prefix = '{"lmp": [{"rt_lmp": 1}'
    suffixes = [
        "",
        "]",
        "],}",
        "]} x",
        "]}}",
        "]}{}",
        ', {"rt_lmp": NaN}]}',
        '], "more": ',
    ]
    suffixes += [']},"status":"ok"', "]},{}", "]}]", "]},{}]", ']},{"more":[1']
    bodies = [prefix + suffix for suffix in suffixes]
    bodies += [
        None,
        "",
        "null",
        "[]",
        f"[{prefix}]}}]",
        "{'lmp': []}",
        '{"LMP": []}',
        '{"lmp": {}}',
    ]
    bodies += [f'{{"error":1}}}},{{"answer":{prefix}]}}']
    actual = values(
        answers(spark, bodies), "response_id", "record_index", "rt_lmp", "reason"
    )
    assert [row[:3] for row in actual] == [(i, None, None) for i in range(len(bodies))]
    assert all(reason for *_, reason in actual)


def test_response_validation_matches_strict_json_parser(spark):
    def is_valid(body):
        try:
            return isinstance(json.loads(body, parse_constant=int)["lmp"], list)
        except (ValueError, LookupError, TypeError):
            return False

    valid_body = (
        '{"a": [1, {"b": "c"}], "lmp": [{"location": "A", "rt_lmp": -1.5e1}, {}, {}]'
    )
    valid_body += ', "z": null}'
    tokens = [
        *"{}[],:\"'\\ \n\t0.-+ex/",
        "",
        "",
        "null",
        "NaN",
        "{}",
        "]}",
        '"x":',
        ",{",
    ]
    rng, bodies = random.Random(0), []
    for _ in range(4000):
        body = valid_body
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(body))
            body = (
                body[:offset] + rng.choice(tokens) + body[offset + rng.randint(0, 2) :]
            )
        bodies.append(body)
    rejected_ids = values(
        answers(spark, bodies).filter("reason IS NOT NULL"), "response_id"
    )
    invalid_bodies = {body for body in bodies if not is_valid(body)}
    assert {bodies[response_id] for (response_id,) in rejected_ids} == invalid_bodies
    assert 0 < len(rejected_ids) < 3800


def test_invalid_field_or_element_parses_as_null(spark):
    elements = '{"rt_lmp": 5e-7, "location": " A"}, {"location": 5, "rt_lmp": "1"}'
    elements += ', {"rt_lmp": true}'
    expected = [
        (0, " A", Decimal("0.000001")),
        (1, None, None),
        (2, None, None),
        (3, None, None),
    ]
    for last_element in (
        "null",
        "7",
        json.dumps('{"rt_lmp": 3}'),
        '{"rt_lmp": 1e30, "date": {"a": [1]}}',
    ):
        result_df = answers(
            spark, ['{"lmp": []}', f'{{"lmp": [{elements}, {last_element}]}}']
        )
        assert values(result_df, "record_index", "location_code", "rt_lmp") == expected


def test_csv_file_is_rejected_with_first_error(spark):
    line = b"1/2/2023,2023-02-01,1,,,,,,,"
    reason_by_body = {
        line + b'"k,""1"""\r\n' + line + b"k": None,
        line + b"k\n\n": "not 10 fields in line 3",
        line + b"k,": "not 10 fields in line 2",
        line
        + b"k\n"
        + line.replace(b",1,", b",1e3,"): "unreadable henry_hub in line 3",
        line + b'""': "missing_key in line 2",
        line + b"k\n" + line + b'"k"': "repeated_key in line 3",
        line + b"\xff": "not UTF-8 text",
        line + b'"k': "unclosed or stray quote in line 2",
        line + b'"k"x': "unclosed or stray quote in line 2",
    }
    rows = [
        make_drop_file(str(i), "2023-01-02", b'"\xff\n' + body)
        for i, body in enumerate(reason_by_body)
    ]
    lines_df = scan_curve_csv(table(spark, "drop_files", rows), GAS)
    expected = [
        (str(i), reason) for i, reason in enumerate(reason_by_body.values()) if reason
    ]
    assert (
        values(find_rejected_csv_files(lines_df), "source_file", "reason") == expected
    )
    assert values(lines_df.filter("source_file = '0'"), "primary_key") == [
        ("k",),
        ('k,"1"',),
    ]


def test_default_legs_match_sample_config(spark, sample_dir):
    sample_legs_df = ParquetCatalog(spark, sample_dir)["curve_legs"]
    assert values(build_default_legs(spark)) == values(sample_legs_df)
    assert get_model_columns(sample_legs_df) == MODEL_COLUMNS


def test_reads_table_with_arbitrary_partition_columns(spark, space, tmp_path):
    report_df = table(
        spark, "daily_store", [{"plant_id": 1, "report_date": "2023-01-02"}]
    )
    catalog = ParquetCatalog(spark, str(tmp_path))
    batches = []
    writer = report_df.selectExpr("*", "7 AS load").write.partitionBy(
        "load", "report_date"
    )
    writer.parquet(catalog.path("daily_store"))
    process_available_batches(
        space,
        "all",
        catalog.stream("daily_store"),
        lambda df, *_: batches.append(values(df)),
    )
    assert batches == [values(catalog["daily_store"])] == [values(report_df)]
