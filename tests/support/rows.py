"""Builders for small test tables and their rows."""

import datetime as dt
import json
import pathlib
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.config import GAS_LEGS, POWER_LEGS
from wattledger.schemas import DATE, TIMESTAMP, MEASURE_DECIMAL, TABLE_SCHEMAS

LEGS = {leg.leg: leg for leg in GAS_LEGS + POWER_LEGS}
MAIL_FOLDER = {"mailbox": "desk@test.invalid", "folder": "in"}

day = dt.date.fromisoformat


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def to_local_path(uri):
    return pathlib.Path(uri.removeprefix("file:"))


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the declared schema of table ``name``.

    Omitted columns are null. Dates and timestamps may be ISO strings.
    """
    converters = {
        DATE: day,
        TIMESTAMP: utc,
        MEASURE_DECIMAL: lambda number: Decimal(str(number)),
    }

    def cast_value(column, value):
        convert = converters.get(TABLE_SCHEMAS[name][column].dataType)
        return (
            convert(value)
            if convert and isinstance(value, (str, int, float))
            else value
        )

    rows = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir, tables):
    """Write every declared table to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_stream_file(data_dir, name, rows):
    """Add a Parquet file to a streaming source table and return its path."""
    table_dir = pathlib.Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    path = table_dir / f"arrival-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(rows, path)
    return path


def plant(plant_id=1, **changes):
    defaults = {"interval_minutes": 60, "node_code": "NODE", "hub_code": "HUB"}
    return {"plant_id": plant_id, **MAIL_FOLDER, **defaults, **changes}


def make_message(message_id, received_at, content, **changes):
    """Build a synthetic message in the default mail folder used by ``plant``."""
    return {
        "message_id": message_id,
        **MAIL_FOLDER,
        "received_at": received_at,
        "attachments": [{"file_name": "data.xlsx", "file_bytes": content}],
        **changes,
    }


def make_price_record(location, timestamp, rt_lmp, fetched_at="2023-02-01", date=None):
    """Build a price record for a UTC ``timestamp``. ``date`` defaults to its UTC date."""
    return {
        "location_code": location,
        "date_text": date or timestamp[:10],
        "instant_text": utc(timestamp).isoformat(timespec="milliseconds"),
        "rt_lmp": rt_lmp,
        "fetched_at": fetched_at,
    }


def make_price_response(response_id, *records):
    """Build a price service response from records that share the same ``fetched_at``."""
    field_names = ("location", "date", "timestamp", "rt_lmp")
    body = json.dumps(
        {"lmp": [dict(zip(field_names, record.values())) for record in records]}
    )
    fetched_at = records[0]["fetched_at"]
    return {"response_id": response_id, "fetched_at": fetched_at, "response_body": body}


def make_quote(leg, trade_date, strip, price, expiration=None):
    """Build one worksheet row for a settlement file."""
    return (trade_date, LEGS[leg].hub, LEGS[leg].product, strip, price, expiration)


def make_drop_file(name, modified_at, content, desk_id=1):
    return dict(
        source_file=name, desk_id=desk_id, modified_at=modified_at, file_bytes=content
    )


def make_settlement_rows(name, modified_at, quotes, desk_id=1):
    """Build the ``settlement_rows`` records for one file."""
    columns = (
        "trade_date_text",
        "hub",
        "product",
        "strip_text",
        "price",
        "expiration_text",
    )
    metadata = {"source_file": name, "desk_id": desk_id, "modified_at": modified_at}
    return [
        {**metadata, "row_index": i, **dict(zip(columns, row))}
        for i, row in enumerate(quotes)
    ]
