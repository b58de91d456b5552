"""Readers for the Parquet tables in a data directory and the curve leg configuration."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wattledger.config import GAS_LEGS, MARKETS, MODEL_COLUMNS, POWER_LEGS
from wattledger.schemas import TABLE_SCHEMAS
from wattledger.storage import exists, is_file

FILES_PER_BATCH_CONF_KEY = "spark.wattledger.stream.files_per_batch"
DEFAULT_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class ParquetCatalog:
    """Catalog of the ``schemas.TABLE_SCHEMAS`` tables, each a NAME.parquet file or directory."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        table_schema = TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(table_schema)
            .parquet(self.path(name))
            .select(table_schema.names)
        )

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""
        return self[name] if exists(self.spark, self.path(name)) else None

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly added Parquet files as a stream."""
        path = self.path(name)
        if is_file(self.spark, path):
            # The file stream source rejects a single file path but accepts a glob that matches it.
            path = f"{self.data_dir}/{{{name}.parquet}}"
        return read_parquet_stream(
            self.spark, path, TABLE_SCHEMAS[name], files_per_batch
        )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files of any age, limiting the number of files per micro-batch.

    By default Spark ignores files more than a week older than the newest one and reads the rest
    in a single batch, so a failure would lose all progress.
    """
    max_files = files_per_batch or int(
        spark.conf.get(FILES_PER_BATCH_CONF_KEY, str(DEFAULT_FILES_PER_BATCH))
    )
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxFilesPerTrigger=max_files
    )
    return reader.parquet(path).select(schema.names)


def build_default_legs(spark: SparkSession) -> DataFrame:
    """Return the built-in leg configuration with the columns of the ``curve_legs`` table."""
    legs = [(*leg, MODEL_COLUMNS.get(leg.leg)) for leg in GAS_LEGS + POWER_LEGS]
    # Building from Arrow embeds the rows in the query plan, so reading them needs no Python worker.
    return spark.createDataFrame(
        pa.table(list(zip(*legs)), names=TABLE_SCHEMAS["curve_legs"].names)
    )


def get_model_columns(legs: DataFrame) -> dict[str, str]:
    """Map model curves to sheet columns, left to right, with at most one entry per stored leg."""
    stored_legs = [leg for market in MARKETS for leg in market.legs]
    model_legs = legs.filter(
        col("leg").isin(stored_legs) & col("model_column").isNotNull()
    )
    leg_columns = model_legs.select("leg", "model_column").collect()
    return dict(
        sorted(leg_columns, key=lambda row: (len(row.model_column), row.model_column))
    )
