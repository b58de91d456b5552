"""Write many small .xlsx workbooks (ECMA-376) in parallel."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from wattledger import files
from wattledger.storage import Workspace

# XML namespaces and content type prefix defined by ECMA-376.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"


def write_workbooks(
    workspace: Workspace, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Write one workbook per ``path`` in ``df``, atomically replacing any existing file.

    Each ``sheet_name`` becomes a sheet with ``columns`` as its header and rows positioned below it
    by the 1-based ``line_number``. Strings become text cells, other values numeric cells and nulls
    empty cells. Each workbook is built in a single task.

    Returns the ``path`` and ``size_bytes`` of each file.
    """
    dtypes = dict(df.dtypes)
    header_xml = _build_row_xml(lit(1), [(lit(name), True) for name in columns])
    cells = [(col(name), dtypes[name] == "string") for name in columns]
    row_xml = _build_row_xml(col("line_number") + 1, cells)
    sorted_rows_xml = sort_array(
        collect_list(struct("line_number", row_xml.alias("xml")))
    )["xml"]
    workbooks_df = (
        df.groupBy("path", "sheet_name")
        .agg(concat(header_xml, array_join(sorted_rows_xml, "")).alias("rows"))
        .groupBy("path")
        .agg(sort_array(collect_list(struct("sheet_name", "rows"))).alias("sheets"))
    )

    @arrow_udf("binary")
    def serialize_workbooks(workbooks: pa.Array) -> pa.Array:
        return pa.array(
            (_build_xlsx_bytes(sheets.as_py()) for sheets in workbooks), pa.binary()
        )

    serialized_df = workbooks_df.select(
        "path", serialize_workbooks("sheets").alias("file_bytes")
    )
    files_df = serialized_df.withColumn("size_bytes", length("file_bytes").cast("long"))
    return files.save_and_list(workspace, files_df)


def _build_row_xml(row_number: Column, values: Sequence[tuple[Column, bool]]) -> Column:
    cells = []
    for index, (value, is_text) in enumerate(values):
        content = value.cast("string")
        for character, entity in (
            (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")) if is_text else ()
        ):
            content = replace(content, lit(character), lit(entity))
        body = ' t="inlineStr"><is><t>%s</t></is>' if is_text else "><v>%s</v>"
        cell_xml = format_string(
            f'<c r="{_get_column_letters(index)}%d"{body}</c>', row_number, content
        )
        cells.append(when(value.isNotNull(), cell_xml))
    return format_string('<row r="%d">%s</row>', row_number, concat_ws("", *cells))


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_xlsx_bytes(sheets: Sequence[dict[str, str]]) -> bytes:
    """Build a workbook's ZIP archive. Entry timestamps are fixed, so the output is deterministic."""
    sheet_parts, sheets_xml, rels_xml = {}, "", ""
    overrides_xml = _build_override_xml("workbook.xml", "sheet.main")
    for sheet_id, sheet in enumerate(sheets, start=1):
        part_name = f"worksheets/sheet{sheet_id}.xml"
        data_xml = f"<sheetData>{sheet['rows']}</sheetData>"
        sheet_parts[f"xl/{part_name}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}">{data_xml}</worksheet>'
        )
        quoted_name = quoteattr(sheet["sheet_name"])
        sheets_xml += (
            f'<sheet name={quoted_name} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        rels_xml += _build_relationship_xml(sheet_id, "worksheet", part_name)
        overrides_xml += _build_override_xml(part_name, "worksheet")
    rels_template = (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{{}}</Relationships>'
    )
    metadata_parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            f'ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": rels_template.format(
            _build_relationship_xml(1, "officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": rels_template.format(rels_xml),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, xml in (metadata_parts | sheet_parts).items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _build_relationship_xml(rel_id: int, rel_type: str, target: str) -> str:
    return f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'


def _build_override_xml(part_name: str, part_type: str) -> str:
    content_type = f"{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"
    return f'<Override PartName="/xl/{part_name}" ContentType="{content_type}"/>'
