"""Explicit schemas for the input and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattledger.config import GAS, POWER, Market

MEASURE_DECIMAL = DecimalType(18, 6)
TOTAL_DECIMAL = DecimalType(28, 6)
STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def build_curve_schema(market: Market) -> StructType:
    """Build a market's wide curve table schema: one row per desk, trade date and delivery month."""
    return schema(
        desk_id=LONG,
        trade_date=DATE,
        strip=DATE,
        **dict.fromkeys(market.legs, MEASURE_DECIMAL),
        **dict.fromkeys(market.expiration_columns, DATE),
        primary_key=STRING,
    )


DAILY_REPORT_SCHEMA = schema(
    plant_id=LONG,
    report_date=DATE,
    gen_revenue=MEASURE_DECIMAL,
    gen_mw=MEASURE_DECIMAL,
    gen_mw_max=MEASURE_DECIMAL,
    lmp_min=MEASURE_DECIMAL,
    lmp_realized=DOUBLE,
    lmp_max=MEASURE_DECIMAL,
    basis=DOUBLE,
)

MODEL_SNAPSHOTS_SCHEMA = schema(
    desk_id=LONG,
    snapshot_date=DATE,
    curve=STRING,
    slot=LONG,
    label=STRING,
    trade_date=DATE,
    strip=DATE,
    price=MEASURE_DECIMAL,
)

_PLANT_SHEET_ROW_SCHEMA = schema(
    source_file=STRING,
    plant_id=LONG,
    modified_at=TIMESTAMP,
    row_index=LONG,
    interval_text=STRING,
)

TABLE_SCHEMAS = {
    "curve_legs": schema(
        leg=STRING,
        market=STRING,
        leg_kind=STRING,
        hub=STRING,
        product=STRING,
        model_column=STRING,
    ),
    "plants": schema(
        plant_id=LONG,
        plant_name=STRING,
        technology=STRING,
        capacity_mw=MEASURE_DECIMAL,
        interval_minutes=IntegerType(),
        node_code=STRING,
        hub_code=STRING,
        mailbox=STRING,
        folder=STRING,
        desk_id=LONG,
    ),
    "mail_messages": schema(
        message_id=LONG,
        mailbox=STRING,
        folder=STRING,
        received_at=TIMESTAMP,
        subject=STRING,
        attachments=ArrayType(schema(file_name=STRING, file_bytes=BINARY)),
    ),
    "price_responses": schema(
        response_id=LONG,
        fetched_at=TIMESTAMP,
        start_date=DATE,
        end_date=DATE,
        location_codes=STRING,
        response_body=STRING,
    ),
    "drop_files": schema(
        source_file=STRING, desk_id=LONG, modified_at=TIMESTAMP, file_bytes=BINARY
    ),
    "revenue_rows": schema(_PLANT_SHEET_ROW_SCHEMA, amount=MEASURE_DECIMAL),
    "generation_rows": schema(_PLANT_SHEET_ROW_SCHEMA, metered_output=MEASURE_DECIMAL),
    "price_records": schema(
        location_code=STRING,
        date_text=STRING,
        instant_text=STRING,
        rt_lmp=MEASURE_DECIMAL,
        fetched_at=TIMESTAMP,
    ),
    "settlement_rows": schema(
        source_file=STRING,
        desk_id=LONG,
        modified_at=TIMESTAMP,
        row_index=LONG,
        trade_date_text=STRING,
        hub=STRING,
        product=STRING,
        strip_text=STRING,
        price=MEASURE_DECIMAL,
        expiration_text=STRING,
    ),
    "daily_store": DAILY_REPORT_SCHEMA,
    "gas_store": build_curve_schema(GAS),
    "power_store": build_curve_schema(POWER),
}
