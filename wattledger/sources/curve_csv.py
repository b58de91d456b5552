"""Read hand-edited curve CSV files, accepting or rejecting each file as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    from_csv,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    try_validate_utf8,
    when,
)

from wattledger.config import Market
from wattledger.functions.parsing import composite_key, parse_date, parse_decimal
from wattledger.operators.effort import with_columns_evaluated_once
from wattledger.operators.keys import find_key_violations
from wattledger.operators.quotes import SETTLEMENT_FILE
from wattledger.schemas import DATE, MEASURE_DECIMAL, STRING, build_curve_schema, schema

_PARSERS_BY_TYPE = {
    DATE: parse_date,
    MEASURE_DECIMAL: parse_decimal,
    STRING: lambda text: nullif(text, lit("")),
}

# A field is either fully double-quoted, with inner quotes doubled, or does not start with a quote.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def is_curve_csv(market: Market) -> Column:
    """Return a predicate that matches files named ``<market>_data*.csv``."""
    file_name = col("source_file")
    return file_name.startswith(f"{market.name}_data") & file_name.endswith(".csv")


def scan_curve_csv(files_df: DataFrame, market: Market) -> DataFrame:
    """Parse each data line of ``files_df`` into a typed row, setting ``reason`` on invalid lines.

    The first line is always skipped, fields map to columns by position, and empty fields become
    null. Multiline records are not supported, so a quote must be closed on the same line.
    """
    columns = [
        column for column in build_curve_schema(market) if column.name != "desk_id"
    ]
    raw_schema = schema(**{column.name: STRING for column in columns}, misshapen=STRING)
    options = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}

    # Latin-1 maps every byte to a character, so this blanks the header regardless of its encoding.
    body = regexp_replace(decode("file_bytes", "ISO-8859-1"), r"\A[^\n]*", "")
    text = try_validate_utf8(encode(body, "ISO-8859-1").cast(STRING))
    content = regexp_replace(text, r"\r?\n\z", "")
    lines_df = files_df.select(
        *SETTLEMENT_FILE,
        posexplode_outer(split(content, r"\r?\n")).alias("line_index", "line"),
    )
    fields_df = lines_df.filter("line_index IS DISTINCT FROM 0").withColumn(
        "fields", from_csv("line", raw_schema.simpleString(), options)
    )

    parsed_columns = {}
    reason = (
        when(col("line").isNull(), "not UTF-8 text")
        .when(
            ~col("line").rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
            "unclosed or stray quote",
        )
        .when(
            expr("line = '' OR fields.misshapen IS NOT NULL"),
            f"not {len(columns)} fields",
        )
    )
    for column in columns:
        text = col("fields")[column.name]
        parsed_columns[column.name] = _PARSERS_BY_TYPE[column.dataType](text)
        reason = reason.when(
            (text != "") & isnull(column.name), f"unreadable {column.name}"
        )
    typed_df = with_columns_evaluated_once(fields_df, **parsed_columns)
    return typed_df.select(
        *SETTLEMENT_FILE, "line_index", *parsed_columns, reason.alias("reason")
    )


def with_contract_checks(lines_df: DataFrame) -> DataFrame:
    """Flag lines that lack ``trade_date`` or ``strip``, or whose ``primary_key`` contradicts them.

    An existing ``reason`` takes precedence.
    """
    expected_key = composite_key("trade_date", "strip")
    contract_error = when(expected_key.isNull(), "missing trade_date or strip").when(
        col("primary_key") != expected_key, "primary_key of other dates"
    )
    return lines_df.withColumn("reason", coalesce("reason", contract_error))


def find_rejected_csv_files(lines_df: DataFrame) -> DataFrame:
    """Return the first error of each file that has an invalid line or a null or duplicate key."""
    invalid_df = lines_df.filter("reason IS NOT NULL").select(
        *SETTLEMENT_FILE, "line_index", "reason"
    )
    key_violations_df = find_key_violations(
        lines_df.filter("reason IS NULL"),
        [*SETTLEMENT_FILE, "primary_key"],
        F.max("line_index").alias("line_index"),
    ).select(*SETTLEMENT_FILE, "line_index", col("problem").alias("reason"))
    error_location = concat(lit("in line "), F.min("line_index") + 1)
    first_error = F.min(struct("line_index", "reason"))["reason"]
    return (
        invalid_df.unionByName(key_violations_df)
        .groupBy(*SETTLEMENT_FILE)
        .agg(concat_ws(" ", first_error, error_location).alias("reason"))
    )
