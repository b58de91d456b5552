"""Connect to a relational database over JDBC and read its tables in parallel."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from wattledger.storage import Workspace

CONF_PREFIX = "spark.wattledger.database."

_JDBC_OPTIONS = ("url", "user", "password", "driver")


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC ``options`` and a connection limit."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_conf(cls, workspace: Workspace) -> Database:
        """The database of the ``spark.wattledger.database.*`` settings.

        Without a ``url`` it is an embedded one in the workspace.
        """
        conf = workspace.spark.conf
        settings = {name: conf.get(CONF_PREFIX + name, None) for name in _JDBC_OPTIONS}
        options = {name: value for name, value in settings.items() if value is not None}
        max_connections = int(
            conf.get(f"{CONF_PREFIX}connections", str(cls.connections))
        )
        if "url" not in options:
            options = {"url": _get_embedded_derby_url(workspace)}
        return cls(workspace.spark, options, max_connections)

    @property
    def dialect(self) -> str:
        """The dialect name from the JDBC URL, such as ``postgresql``."""
        return self.options["url"].split(":")[1]

    def read(self, table: str, schema: StructType, partition_column: str) -> DataFrame:
        """Read a full table with the given schema, range-partitioned on a numeric or date column.

        The first and last ranges are open-ended, so the bounds affect skew but never drop rows.
        """
        table = validate_table_name(table)
        quoted_column = quote_identifier(partition_column)
        bounds_query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}"
        lower_bound, upper_bound = (
            self._reader().option("query", bounds_query).load().first()
        )
        reader = self._reader().options(
            dbtable=table, customSchema=schema.toDDL(), fetchsize=10000
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return reader.load().select(schema.names)

    def has_table(self, table: str) -> bool:
        schema_name, _, table_name = validate_table_name(table).rpartition(".")
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema_name = normalize_case(schema_name) or connection.getSchema()
            with closing(
                metadata.getTables(None, schema_name, normalize_case(table_name), None)
            ) as result_set:
                while result_set.next():
                    if result_set.getString("TABLE_NAME") == normalize_case(table_name):
                        return True
        return False

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL statements. Commit on success, roll back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement.executeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options)

    def _connect(self):
        jvm = self.spark._jvm
        if "driver" in self.options:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        return jvm.java.sql.DriverManager.getConnection(
            self.options["url"], self.options.get("user"), self.options.get("password")
        )


def validate_table_name(table: str) -> str:
    """Return ``table`` if it is safe to interpolate into SQL, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table, re.ASCII):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _get_embedded_derby_url(workspace: Workspace) -> str:
    """Return a JDBC URL for Spark's bundled Derby, which needs no server but is single-process."""
    if not re.fullmatch(r"local(\[.*\])?", workspace.spark.sparkContext.master):
        raise RuntimeError(
            f"executors cannot share an embedded database: set {CONF_PREFIX}url"
        )
    # Prevent Derby from writing a log file to the working directory.
    workspace.spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    scheme, _, path = workspace.path("database").partition(":")
    # Derby cannot open a remote directory, so remote workspaces use an in-memory database.
    return (
        f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path};create=true"
    )
