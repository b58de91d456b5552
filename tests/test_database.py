"""Test JDBC staging, merging and reading against the embedded database."""

from decimal import Decimal

import pytest

from tests.support.compare import values
from tests.support.rows import day, make_drop_file, make_quote, table
from wattledger.schemas import DATE, MEASURE_DECIMAL, schema
from wattledger.sources.database import Database

TABLE_SCHEMA = schema(day=DATE, price=MEASURE_DECIMAL)
STORED_ROWS = [
    (day("1900-01-01"), Decimal("-999999999999.999999")),
    (day("2023-03-26"), Decimal(2)),
]


def test_reads_connection_options_from_spark_conf(space, setting):
    # The URL and credentials are fake.
    options = {
        "url": "jdbc:postgresql://db.invalid/energy",
        "user": "loader",
        "password": "hush",
    }
    for name, value in {**options, "connections": "3"}.items():
        setting(f"spark.wattledger.database.{name}", value)
    database = Database.from_conf(space)
    assert (database.options, database.connections, database.dialect) == (
        options,
        3,
        "postgresql",
    )
    assert "hush" not in repr(database)
    with pytest.raises(ValueError, match="not a plain table name"):
        database.has_table("prices; --")
