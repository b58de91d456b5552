"""Naive single-machine reference readers for test files, independent of the library's parsers.

They load the raw inputs into the backlog tables so that the SQL queries can run against them.
"""

import csv
import datetime as dt
import html
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal

from tests.support.compare import fetch_arrow_table
from tests.support.rows import make_arrow_table, make_settlement_rows, utc
from tests.support.workbooks import SETTLEMENT_HEADERS
from wattledger import config
from wattledger.plans.inputs_sql import RESPONSE_RECORDS


def read_sheet(
    content, sheet_name, headers, numeric_header, date_format, optional_headers=()
):
    """Parse a sheet into ``{row_index: values}``, or return None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    parts = {
        part.removeprefix("xl/"): archive.read(part).decode()
        for part in archive.namelist()
    }
    sheet_rel_ids = dict(
        re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["workbook.xml"])
    )
    rel_targets = dict(
        re.findall(r' Id="(.*?)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t>", parts.get("sharedStrings.xml", ""), re.S
    )
    if sheet_name is not None and sheet_name not in sheet_rel_ids:
        return None
    grid = {}
    xml = parts[rel_targets[sheet_rel_ids[sheet_name or next(iter(sheet_rel_ids))]]]
    for column, row, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', xml, re.S
    ):
        text = re.search(r"<[vt]\b[^>]*>(.*?)</[vt]>", body, re.S)[1]
        if 't="e"' in attrs:
            continue
        if " t=" in attrs:
            value = html.unescape(
                shared_strings[int(text)] if 't="s"' in attrs else text
            )
        elif " s=" in attrs:
            timestamp = dt.datetime(1899, 12, 30) + dt.timedelta(
                seconds=round(float(text) * 86400)
            )
            value = timestamp.strftime(date_format)
        else:
            value = _parse_decimal(text)
        grid.setdefault(int(row) - 2, {})[column] = value
    columns = {header: column for column, header in grid.pop(-1, {}).items()}
    if set(headers) - set(columns) - set(optional_headers):
        return None
    for cells in grid.values():
        if isinstance(cells.get(columns[numeric_header]), str):
            del cells[columns[numeric_header]]
    rows = {
        i: [cells.get(columns.get(h)) for h in headers] for i, cells in grid.items()
    }
    return {i: row for i, row in rows.items() if row != [None] * len(headers)}


def read_attachment_sheets(message):
    """Return ``{sheet_name: rows}`` for a message's first attachment, or ``{}`` if unreadable."""
    content = ((message["attachments"] or [None])[0] or {}).get("file_bytes")
    sheets = {
        name: read_sheet(
            content, name, [config.INTERVAL_HEADER, header], header, "%F %T"
        )
        for name, header in (
            (config.REVENUE_SHEET, config.REVENUE_HEADER),
            (config.GENERATION_SHEET, config.GENERATION_HEADER),
        )
    }
    return {} if None in sheets.values() else sheets


def read_pending_workbooks(connection):
    """Yield ``(file, market, rows)`` per gas or power file. ``rows`` is None if unreadable."""
    for file in fetch_arrow_table(connection, "FROM drop_files").to_pylist():
        if market_match := re.match("icecleared_(gas|power)", file["source_file"]):
            optional_headers = ["EXPIRATION DATE"] if market_match[1] == "power" else []
            layout = (SETTLEMENT_HEADERS, "SETTLEMENT PRICE", "%F", optional_headers)
            yield file, market_match[1], read_sheet(file["file_bytes"], None, *layout)


def use_pending_workbooks_as_backlog(connection):
    """Replace the ``settlement_rows`` view with rows parsed from the pending workbooks."""
    backlog = []
    for file, _, rows in read_pending_workbooks(connection):
        for i, row in (rows or {}).items():
            name = file["source_file"]
            modified_at = file["modified_at"]
            (settlement_row,) = make_settlement_rows(
                name, modified_at, [row], file["desk_id"]
            )
            backlog.append({**settlement_row, "row_index": i})
    replace_view(
        connection, "settlement_rows", make_arrow_table("settlement_rows", backlog)
    )


def use_mail_as_backlog(connection, newest_only):
    """Replace the sheet and price views with rows from mail attachments and price responses."""
    messages_sql = "FROM mail_messages ORDER BY received_at NULLS FIRST, message_id"
    messages = fetch_arrow_table(connection, messages_sql).to_pylist()
    targets = {
        config.REVENUE_SHEET: ("revenue_rows", "amount", []),
        config.GENERATION_SHEET: ("generation_rows", "metered_output", []),
    }
    for plant_id, *folder_key in connection.sql(
        "SELECT plant_id, mailbox, folder FROM plants"
    ).fetchall():
        plant_messages = [
            msg for msg in messages if [msg["mailbox"], msg["folder"]] == folder_key
        ]
        for message_index, message in enumerate(
            plant_messages[-1:] if newest_only else plant_messages
        ):
            name = f"{plant_id}/{message_index:06}"
            metadata = {
                "source_file": name,
                "plant_id": plant_id,
                "modified_at": utc("2023-01-01"),
            }
            for sheet, rows in read_attachment_sheets(message).items():
                _, column, backlog = targets[sheet]
                for i, (text, value) in rows.items():
                    backlog.append(
                        {
                            **metadata,
                            "row_index": i,
                            "interval_text": text,
                            column: value,
                        }
                    )
    for view, _, backlog in targets.values():
        replace_view(connection, view, make_arrow_table(view, backlog))
    price_records_sql = f"""WITH {RESPONSE_RECORDS}
        SELECT location_code, CAST(price_date AS VARCHAR) AS date_text,
            strftime(ts_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS instant_text, rt_lmp, fetched_at
        FROM records"""
    replace_view(
        connection, "price_records", fetch_arrow_table(connection, price_records_sql)
    )


def replace_view(connection, name, table):
    connection.register(f"given_{name}", table)
    connection.execute(f"CREATE TABLE new_{name} AS FROM given_{name}")
    connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM new_{name}")


def read_gas_csv(content):
    """Parse a gas CSV file into typed rows, key first. Return ``[]`` if any row is invalid."""

    def parse_date(text):
        if not re.fullmatch(r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}", text):
            raise ValueError(text)
        return dt.datetime.strptime(
            text, "%m/%d/%Y" if "/" in text else "%Y-%m-%d"
        ).date()

    def parse_price(text):
        if set(text) - set("+-.0123456789") or abs(float(text)) >= 1e12:
            raise ValueError(text)
        return _parse_decimal(text)

    parsers = [parse_date, parse_date, *[parse_price] * 6, parse_date, str]
    try:
        rows = [
            [
                parse(text) if text else None
                for parse, text in zip(parsers, fields, strict=True)
            ]
            for fields in csv.reader(content.decode().splitlines()[1:])
        ]
    except ValueError:
        return []
    keys = {row[-1] for row in rows} - {None}
    return [(row[-1], *row[:-1]) for row in rows] if len(keys) == len(rows) else []


def _parse_decimal(text):
    return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
