"""Builders for small .xlsx test files."""

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from wattledger import config

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SETTLEMENT_HEADERS = [
    "TRADE DATE",
    "HUB",
    "PRODUCT",
    "STRIP",
    "SETTLEMENT PRICE",
    "EXPIRATION DATE",
]


class RawCell(str):
    """The XML of a cell from just after its name, such as ``t="e"><v>#N/A</v>``."""


NOT_AVAILABLE = RawCell('t="e"><v>#N/A</v>')


def make_workbook(sheets, inline=False, date_format=None, properties=""):
    """Build .xlsx bytes from ``{sheet_name: rows}``.

    Cells with a value of None are omitted. Worksheet parts are numbered in reverse order.
    """
    shared_strings = []
    parts = {}
    sheets_xml = ""
    rels_xml = ""

    def render_cell(value, cell_ref):
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, dt.datetime):
            serial = (value - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)
            return f'<c r="{cell_ref}" s="1"><v>{serial:.10f}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    for sheet_index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        body = ""
        for row_number, row in enumerate(rows, start=1):
            cells = (
                render_cell(value, f"{_column_letters(i)}{row_number}")
                for i, value in enumerate(row)
            )
            body += f'<row r="{row_number}">{"".join(cells)}</row>'
        parts[part] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{sheet_index + 1}" r:id="rId{sheet_index}"/>'
        rels_xml += f'<Relationship Id="rId{sheet_index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
    for rel_type in ("styles", "sharedStrings"):
        rels_xml += f'<Relationship Id="{rel_type}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="/xl/{rel_type}.xml"/>'
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["styles.xml"] = (
        f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="{date_format}"/>'
        f'</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="{164 if date_format else 22}"/>'
        "</cellXfs></styleSheet>"
    )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}", xml)
    return buffer.getvalue()


def make_plant_workbook(revenue, generation, **options):
    """Build a plant workbook from revenue and generation ``(time, value)`` rows."""
    sheets = {
        config.GENERATION_SHEET: [
            (config.INTERVAL_HEADER, config.GENERATION_HEADER),
            *generation,
        ],
        config.REVENUE_SHEET: [
            (config.INTERVAL_HEADER, config.REVENUE_HEADER),
            *revenue,
        ],
    }
    return make_workbook(sheets, **options)


def make_settlement_workbook(rows, headers=SETTLEMENT_HEADERS, **options):
    return make_workbook(
        {"Settlements": [headers, *rows], "Notes": [["unused"]]}, **options
    )


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
