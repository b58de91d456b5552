"""Parse workbooks in parallel into typed rows tagged with their sheet name and row index."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger import config
from wattledger.operators.quotes import is_file_of
from wattledger.schemas import LONG, MEASURE_DECIMAL, STRING, schema
from wattledger.sources import xlsx

# Safe as a sentinel because "*" is not a valid sheet name.
ALL_SHEETS = "*"


class UnreadableWorkbookError(Exception):
    """Raised when a file is not a complete workbook or lacks a required sheet or header."""


@dataclass(frozen=True)
class SheetSpec:
    """Expected schema of a sheet with headers in row 1. Column order and extra columns are ignored.

    ``texts`` and ``numbers`` map column names to headers; ``optional`` columns may be missing.
    A ``name`` of None selects the first sheet, and ``ALL_SHEETS`` selects all. Date cells in text
    columns become ISO strings, including the time to the nearest second if ``keeps_time`` is set.
    """

    name: str | None
    texts: Mapping[str, str]
    numbers: Mapping[str, str]
    optional: tuple[str, ...] = ()
    keeps_time: bool = False


PLANT_SHEET_SPECS = tuple(
    SheetSpec(
        name,
        {"interval_text": config.INTERVAL_HEADER},
        {"cell_value": header},
        keeps_time=True,
    )
    for name, header in (
        (config.REVENUE_SHEET, config.REVENUE_HEADER),
        (config.GENERATION_SHEET, config.GENERATION_HEADER),
    )
)


def build_settlement_sheet_spec(market: config.Market) -> SheetSpec:
    """Build the exchange's sheet spec. Expiration is required only if the market stores it."""
    return SheetSpec(
        name=None,
        texts={
            "trade_date_text": "TRADE DATE",
            "hub": "HUB",
            "product": "PRODUCT",
            "strip_text": "STRIP",
            "expiration_text": "EXPIRATION DATE",
        },
        numbers={"price": "SETTLEMENT PRICE"},
        optional=() if market.expiring_leg else ("expiration_text",),
    )


def scan_settlement_workbooks(files: DataFrame, market: config.Market) -> DataFrame:
    """Read raw settlement rows from the ``files`` whose names match the market."""
    market_files = files.where(is_file_of(market))
    return scan_workbooks(market_files, [build_settlement_sheet_spec(market)]).drop(
        "sheet_name"
    )


def scan_workbooks(files: DataFrame, sheet_specs: Sequence[SheetSpec]) -> DataFrame:
    """Expand each file's ``file_bytes`` into the non-empty rows of the specified sheets.

    All specs must declare the same columns. Rows retain their file's other columns and gain
    ``sheet_name`` and ``row_index`` (0 for the row below the header). Numbers are rounded half up
    to six decimal places; non-numeric cells in numeric columns become null. Parsing is all or
    nothing: an unreadable workbook yields a single row with the error in ``reason``.
    """
    passthrough_schema = files.drop("file_bytes").schema
    columns = [*sheet_specs[0].texts, *sheet_specs[0].numbers]
    parsed_schema = schema(
        sheet_name=STRING,
        row_index=LONG,
        **dict.fromkeys(columns, STRING),
        reason=STRING,
    )
    parsed_type = pa.struct(to_arrow_schema(parsed_schema))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_columns = batch.select(passthrough_schema.names)
            for file_index, content in enumerate(batch["file_bytes"]):
                try:
                    rows = _read_workbook(content.as_py(), sheet_specs)
                except UnreadableWorkbookError as exc:
                    rows = [{"reason": str(exc)}]
                repeated_columns = file_columns.take(pa.repeat(file_index, len(rows)))
                arrays = [
                    *repeated_columns.columns,
                    *pa.array(rows, parsed_type).flatten(),
                ]
                yield pa.record_batch(
                    arrays, names=passthrough_schema.names + parsed_schema.names
                )

    parsed_df = files.mapInArrow(
        parse_batches, schema(passthrough_schema, parsed_schema)
    )
    return parsed_df.withColumns(
        {name: col(name).try_cast(MEASURE_DECIMAL) for name in sheet_specs[0].numbers}
    )


def _read_workbook(
    content: bytes | None, sheet_specs: Sequence[SheetSpec]
) -> list[tuple]:
    if not content:
        raise UnreadableWorkbookError("missing or empty file")
    try:
        workbook = xlsx.Workbook(content)
        first_sheet = next(iter(workbook.sheets), "")
        return [
            row
            for spec in sheet_specs
            for name in (
                workbook.sheets
                if spec.name == ALL_SHEETS
                else [spec.name or first_sheet]
            )
            for row in _read_sheet(workbook, name, spec)
        ]
    except xlsx.CORRUPT_WORKBOOK_ERRORS as exc:
        raise UnreadableWorkbookError(f"not a complete .xlsx workbook: {exc}") from exc


def _read_sheet(workbook: xlsx.Workbook, name: str, spec: SheetSpec) -> Iterator[tuple]:
    if name not in workbook.sheets:
        raise UnreadableWorkbookError(f"no sheet '{name}'")
    rows = workbook.rows(name)
    row_number, headers = next(rows, (1, {}))
    positions = {
        header: position
        for position, header in reversed(headers.items())
        if row_number == 1
    }
    for column, header in {**spec.texts, **spec.numbers}.items():
        if header not in positions and column not in spec.optional:
            raise UnreadableWorkbookError(f"no header '{header}' in sheet '{name}'")
    text_positions = [positions.get(header) for header in spec.texts.values()]
    numeric_positions = [positions.get(header) for header in spec.numbers.values()]
    for row_number, cells in rows:
        values = [
            _as_text(cells.get(position), spec.keeps_time)
            for position in text_positions
        ]
        values += [_as_number(cells.get(position)) for position in numeric_positions]
        if values.count(None) < len(values):
            yield (name, row_number - 2, *values, None)


def _as_text(value: xlsx.CellValue, include_time: bool) -> str | None:
    if not isinstance(value, dt.datetime):
        return None if value is None else str(value)
    if include_time:
        return (value + dt.timedelta(milliseconds=500)).isoformat(" ", "seconds")
    return value.date().isoformat()


def _as_number(value: xlsx.CellValue) -> str | None:
    return str(value) if isinstance(value, Decimal) else None
