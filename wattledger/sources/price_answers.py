"""Parse JSON responses from the hourly price service."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    posexplode_outer,
    schema_of_variant,
    to_json,
    transform,
    when,
)

from wattledger.operators.prices import parse_price_records
from wattledger.schemas import MEASURE_DECIMAL

# Schema of one price record. Variant fields preserve the JSON type, which a cast would lose.
RECORD_SCHEMA = (
    "struct<location: variant, date: string, timestamp: string, rt_lmp: variant>"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Explode each response's ``lmp`` array into typed rows, numbered by ``record_index``.

    Missing or unparseable fields become null. A response that is not a well-formed JSON object with
    an ``lmp`` array yields a single row with a ``reason`` and no partially parsed records.
    """
    body = col("response_body")
    exploded_records = posexplode_outer("records").alias("record_index", "record")
    exploded_df = (
        responses_df.withColumn("records", _parse_records(body))
        .withColumn(
            "reason", when(col("records").isNull(), _get_rejection_reason(body))
        )
        .select("response_id", "fetched_at", "reason", exploded_records)
    )
    records_df = exploded_df.filter(
        "record_index IS NOT NULL OR reason IS NOT NULL"
    ).withColumns(
        {
            "location_code": _null_unless_json_type(
                "record.location", "STRING"
            ).try_cast("string"),
            "date_text": col("record.date"),
            "instant_text": col("record.timestamp"),
            "rt_lmp": _null_unless_json_type(
                "record.rt_lmp", "DECIMAL|BIGINT|DOUBLE"
            ).try_cast(MEASURE_DECIMAL),
        }
    )
    return parse_price_records(records_df.drop("record"))


def is_valid_response(body: Column) -> Column:
    return _parse_records(body).isNotNull()


def _parse_records(body: Column) -> Column:
    """Parse a response body into an array of records, or null if the response is invalid.

    A single non-object element makes the whole typed array null. Only in that case are elements
    parsed individually, as variants, so that a string containing JSON is not treated as an object.
    """
    fallback_records = transform(
        _parse_lmp_array(body, "variant"),
        lambda element: from_json(to_json(element), RECORD_SCHEMA),
    )
    return coalesce(_parse_lmp_array(body, RECORD_SCHEMA), fallback_records)


def _parse_lmp_array(body: Column, element_schema: str) -> Column:
    """Parse the ``lmp`` array, or return null unless the body is exactly one JSON object.

    Spark's parser stops after the first value and returns partial results on error. To detect both
    cases, the body is wrapped in an array and followed by a random sentinel. It is accepted only
    if that array is well-formed and contains exactly one value followed by the sentinel.
    """
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), body, lit(f',{{"end_of_answer":"{sentinel}"}}]'))
    value_schema = f"struct<lmp: array<{element_schema}>, end_of_answer: string>"
    parsed = array(from_json(wrapped, f"array<{value_schema}>", _STRICT_JSON_OPTIONS))
    fully_parsed = F.filter(
        parsed, lambda values: get(values, 1)["end_of_answer"] == sentinel
    )
    return when(json_array_length(wrapped) == 2, get(get(fully_parsed, 0), 0)["lmp"])


def _get_rejection_reason(body: Column) -> Column:
    return (
        when(body.isNull(), "no body")
        .when(~body.rlike(r"\A\s*\{"), "not a JSON object")
        .otherwise("malformed JSON or no 'lmp' array")
    )


def _null_unless_json_type(field: str, type_pattern: str) -> Column:
    return when(schema_of_variant(field).rlike(rf"\A(?:{type_pattern})"), col(field))
