"""End-to-end morning job that builds each plant's spreadsheet report from emailed workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
)

from wattledger import files
from wattledger.config import TOTAL_LABEL
from wattledger.functions.parsing import parse_date
from wattledger.jobs import daily_report
from wattledger.reports.plants import (
    REPORT_LINES_SCHEMA,
    MTD_COLUMN_NAMES,
    build_report_lines,
)
from wattledger.sinks.csv_export import write_csv_files
from wattledger.sinks.keyed_table import KeyedTable, conform_to_schema
from wattledger.sinks.workbooks import write_workbooks
from wattledger.sources.workbooks import ALL_SHEETS, SheetSpec, scan_workbooks
from wattledger.storage import Workspace, claim_folder

HEADERS = ("date", *MTD_COLUMN_NAMES)


def run_mail_to_report(
    space: Workspace,
    messages: DataFrame,
    price_responses: DataFrame,
    plants: DataFrame,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Load each plant's latest workbook, export its new rows and rewrite its report.

    If a stage fails, later stages do not run. Returns the report lines read back from the files.
    """
    report = daily_report.report_from_mail(
        space, messages, price_responses, plants, seed
    )
    export_new_rows(space, KeyedTable(space, daily_report.REPORT_TABLE).staged())
    return read_reports(space, write_reports(space, report))


def export_new_rows(space: Workspace, new_rows: DataFrame) -> None:
    """Write each plant's ``new_rows`` to ``exports/new_report_rows/plant_<id>.csv``."""
    claim_folder(space.spark, space.path("exports"))
    path = format_string("exports/new_report_rows/plant_%d.csv", "plant_id")
    export_df = new_rows.withColumns({"path": path, "date": col("report_date")})
    write_csv_files(space, export_df, HEADERS, order=["date"])


def write_reports(space: Workspace, report: DataFrame) -> DataFrame:
    """Write ``exports/reports/plant_<id>.xlsx``, one sheet per month; return the file listing."""
    claim_folder(space.spark, space.path("exports"))
    layout_columns = {
        "path": format_string("exports/reports/plant_%d.xlsx", "plant_id"),
        "sheet_name": substring_index(col("report_month").cast("string"), "-", 2),
        "date": coalesce(col("report_date").cast("string"), lit(TOTAL_LABEL)),
    }
    return write_workbooks(
        space, build_report_lines(report).withColumns(layout_columns), HEADERS
    )


def read_reports(space: Workspace, listing: DataFrame) -> DataFrame:
    """Read the listed report files into the schema returned by ``build_report_lines``."""
    sheet_spec = SheetSpec(ALL_SHEETS, texts=dict(zip(HEADERS, HEADERS)), numbers={})
    workbooks = files.with_file_bytes(space, listing).select("path", "file_bytes")
    read_error = raise_error(concat_ws(": ", "path", "reason"))
    lines = scan_workbooks(workbooks, [sheet_spec]).withColumns(
        {
            "plant_id": regexp_extract("path", r"plant_(-?\d+)\.xlsx", 1),
            "report_month": concat("sheet_name", lit("-01")),
            "line_number": coalesce(col("row_index") + 1, read_error),
            "report_date": parse_date(col("date")),
        }
    )
    return conform_to_schema(lines, REPORT_LINES_SCHEMA)
