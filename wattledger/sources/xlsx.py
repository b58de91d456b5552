"""Read cell values from a single .xlsx file (ECMA-376), the per-file step of a workbook scan."""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

CellValue = str | Decimal | dt.datetime | None

# Exceptions raised by the zip, XML and number parsers on a corrupt or truncated workbook.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in ECMA-376 date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


class Workbook:
    """An open workbook. ``sheets`` maps sheet names, in tab order, to their archive paths."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_xml = self._xml("xl/workbook.xml")
        self._ns = workbook_xml.tag.removesuffix("workbook")
        parts_by_id, parts_by_type = {}, {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = parts_by_type[
                posixpath.basename(rel.attrib["Type"])
            ] = part
        self.sheets = {
            sheet.attrib["name"]: parts_by_id[rel_id]
            for sheet in workbook_xml.iter(f"{self._ns}sheet")
            for attr_name, rel_id in sheet.attrib.items()
            if attr_name.endswith("}id")
        }
        strings_part = parts_by_type.get("sharedStrings")
        styles_part = parts_by_type.get("styles")
        self._strings = (
            [self._text(item) for item in self._xml(strings_part)]
            if strings_part
            else []
        )
        self._date_styles = (
            self._find_date_styles(self._xml(styles_part)) if styles_part else set()
        )
        uses_1904_epoch = any(
            element.get("date1904") in ("1", "true") for element in workbook_xml
        )
        self._epoch = (
            dt.datetime(1904, 1, 1) if uses_1904_epoch else dt.datetime(1899, 12, 30)
        )

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, CellValue]]]:
        """Yield each stored row's 1-based number and its values keyed by column number."""
        row_tag, row_number = f"{self._ns}row", 0
        with self._archive.open(self.sheets[sheet_name]) as part:
            for _, row in ElementTree.iterparse(part):
                if row.tag != row_tag:
                    continue
                row_number, column_number, values = (
                    int(row.get("r", row_number + 1)),
                    0,
                    {},
                )
                for cell in row:
                    column_number = (
                        _parse_column_number(cell.get("r", "")) or column_number + 1
                    )
                    values[column_number] = self._value(cell)
                yield row_number, values
                row.clear()

    def _value(self, cell: ElementTree.Element) -> CellValue:
        """Parse a cell or its cached formula result as text, a number or a date, otherwise None."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline_string = cell.find(f"{self._ns}is")
            return None if inline_string is None else self._text(inline_string)
        raw_value = cell.findtext(f"{self._ns}v")
        if cell_type == "str":
            return raw_value
        if not raw_value or cell_type in ("b", "e"):
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "d":
            return dt.datetime.fromisoformat(raw_value).replace(tzinfo=None)
        if cell.get("s") in self._date_styles:
            try:
                return self._epoch + dt.timedelta(days=float(raw_value))
            except OverflowError:
                return Decimal(raw_value)
        return Decimal(raw_value)

    def _text(self, item: ElementTree.Element) -> str:
        plain_text = item.findtext(f"{self._ns}t", "")
        runs = item.findall(f"{self._ns}r")
        return plain_text + "".join(run.findtext(f"{self._ns}t", "") for run in runs)

    def _find_date_styles(self, styles: ElementTree.Element) -> set[str]:
        date_format_ids = _DATE_FORMAT_IDS | {
            int(custom_format.attrib["numFmtId"])
            for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[dmyhs]",
                _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]),
                re.I,
            )
        }
        return {
            str(index)
            for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
            if int(style.get("numFmtId", 0)) in date_format_ids
        }

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
