"""Write UTF-8 CSV exports with a header and read them back with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    from_csv,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    sort_array,
    split,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from wattledger import files
from wattledger.config import Market
from wattledger.operators.curves import DESK_DATE
from wattledger.schemas import build_curve_schema
from wattledger.storage import Workspace, claim_folder, scratch_space

# RFC 4180 quoting, untrimmed strings and full-precision timestamps make round trips lossless.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "mode": "FAILFAST",
}

# Well below spreadsheet row limits, and small enough for one task to read a whole file.
LINES_PER_FILE = 100_000


def export_csv(
    workspace: Workspace, name: str, df: DataFrame, order: Sequence[str]
) -> str:
    """Overwrite ``exports/<name>`` with globally sorted part files.

    ``df`` is materialized first because a range sort reads its input twice, once for sampling. If
    computing ``df`` fails, the previous export is left intact.
    """
    path = workspace.replaceable("exports", name)
    with scratch_space(workspace.spark) as scratch:
        writer = scratch.materialize(df).orderBy(*order).write.mode("overwrite")
        writer.options(**CSV_OPTIONS, header=True).csv(path)
    return path


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files by column position, skipping the header and failing on malformed values.

    Empty fields are read as null. A sentinel ``nullValue`` preserves quoted empty strings.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, header=True, multiLine=True
    )
    return reader.csv(path, nullValue="\0")


def export_desk_curves(
    workspace: Workspace,
    name: str,
    curves: DataFrame,
    lines_per_file: int = LINES_PER_FILE,
) -> str:
    """Overwrite ``exports/<name>`` with curves partitioned by desk, sorted by trade date and strip.

    Each desk starts in ``desk_id=<n>/first_line=1/`` and is split into more files if it exceeds
    ``lines_per_file``. Line numbers are derived from per-date counts, so a large desk can be sorted
    and written in parallel.
    """
    path = workspace.replaceable("exports", name)
    (
        _with_first_line(curves, lines_per_file)
        .repartition("desk_id", "first_line")
        .sortWithinPartitions("desk_id", "first_line", "trade_date", "strip")
        .write.mode("overwrite")
        .options(
            **CSV_OPTIONS,
            header=True,
            partitionOverwriteMode="static",
            maxRecordsPerFile=0,
        )
        .partitionBy("desk_id", "first_line")
        .csv(path)
    )
    return path


def export_editable_curves(
    workspace: Workspace,
    market: Market,
    curves: DataFrame,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write each desk's curves with the layout and file name that the CSV loader expects.

    For gas, the path is ``exports/gas_data/desk_id=<n>/gas_data.csv``. A longer history continues
    in ``gas_data_<first line>.csv``, and each file can be edited and loaded independently.
    """
    claim_folder(workspace.spark, workspace.path("exports"))
    name = f"{market.name}_data"
    columns = build_curve_schema(market).names
    suffix = when(col("first_line") > 1, format_string("_%d", "first_line")).otherwise(
        ""
    )
    path = format_string(f"exports/{name}/desk_id=%d/{name}%s.csv", "desk_id", suffix)
    curves_with_path = _with_first_line(
        curves.select(columns), lines_per_file
    ).withColumn("path", path)
    write_csv_files(
        workspace, curves_with_path, columns[1:], order=["trade_date", "strip"]
    )


def write_csv_files(
    workspace: Workspace, df: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> None:
    """Write one sorted CSV file per ``path`` in ``df``. The caller must limit the rows per path."""
    line = to_csv(struct(*columns), CSV_OPTIONS).alias("line")
    lines = sort_array(collect_list(struct(*order, line)))["line"]
    text = concat_ws("\n", lit(",".join(columns)), lines, lit(""))
    files.save_files(
        workspace, df.groupBy("path").agg(text.cast("binary").alias("file_bytes"))
    )


def read_desk_curves(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the files written by ``export_desk_curves``, adding a per-desk ``line_number``."""
    file_schema = StructType([field for field in schema if field.name != "desk_id"])
    partition_pattern = r"/desk_id=(-?\d+)/first_line=(\d+)/[^/]*\z"
    contents = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        regexp_extract("_metadata.file_path", partition_pattern, 1)
        .cast("long")
        .alias("desk_id"),
        regexp_extract("_metadata.file_path", partition_pattern, 2)
        .cast("long")
        .alias("first_line"),
        "value",
    )
    return (
        contents.select(
            "*", posexplode(split("value", r"\r?\n")).alias("position", "line")
        )
        .filter("position > 0 AND line <> ''")
        .withColumn("line_number", col("first_line") + col("position") - 1)
        .withColumn("fields", from_csv("line", file_schema.toDDL(), CSV_OPTIONS))
        .select("desk_id", "line_number", "fields.*")
    )


def _with_first_line(curves: DataFrame, lines_per_file: int) -> DataFrame:
    """Add ``first_line``, the per-desk line number at which each row's output file starts."""
    date_window = Window.partitionBy("desk_id").orderBy("trade_date")
    offsets = (
        curves.groupBy(*DESK_DATE)
        .count()
        .select(
            *DESK_DATE,
            (F.sum("count").over(date_window) - col("count")).alias("offset"),
        )
    )
    row_number_in_date = row_number().over(
        Window.partitionBy(*DESK_DATE).orderBy("strip")
    )
    return (
        curves.join(offsets, list(DESK_DATE))
        .withColumn("offset", col("offset") + row_number_in_date - 1)
        .withColumn("first_line", col("offset") - col("offset") % lines_per_file + 1)
        .select(*curves.columns, "first_line")
    )
