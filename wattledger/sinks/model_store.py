"""Storage for each desk's published financial model inputs and their dated snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wattledger.config import MODEL_DATE_CELL
from wattledger.functions.parsing import snapshot_label
from wattledger.operators.latest import get_latest_rows
from wattledger.operators.model import MODEL_CELL
from wattledger.schemas import (
    DATE,
    LONG,
    MEASURE_DECIMAL,
    MODEL_SNAPSHOTS_SCHEMA,
    STRING,
    schema,
)
from wattledger.sinks.keyed_table import (
    KeyedTable,
    TableSpec,
    partition_by_hash,
    conform_to_schema,
)
from wattledger.storage import Workspace, claim_folder

# The model's trade date is stored as an input cell, so it is updated together with the prices.
DATE_INPUT = "trade_date"

MODEL_INPUTS_SPEC = TableSpec(
    name="model_inputs",
    schema=schema(
        desk_id=LONG,
        curve=STRING,
        slot=LONG,
        trade_date=DATE,
        strip=DATE,
        price=MEASURE_DECIMAL,
        cell=STRING,
    ),
    keys=MODEL_CELL,
    partition=partition_by_hash("desk_id"),
)


def publish(workspace: Workspace, cells_df: DataFrame) -> None:
    """Upsert the given cells, including null values, and set the trade date of their desks.

    Cells missing from ``cells_df`` are not cleared: they keep their previous value and trade date.
    """
    date_cells_df = (
        cells_df.groupBy("desk_id")
        .agg(F.max("trade_date").alias("trade_date"))
        .withColumns(
            {"curve": lit(DATE_INPUT), "slot": lit(0), "cell": lit(MODEL_DATE_CELL)}
        )
    )
    KeyedTable(workspace, MODEL_INPUTS_SPEC).upsert(
        cells_df.unionByName(date_cells_df, allowMissingColumns=True)
    )


def read_published_cells(workspace: Workspace) -> DataFrame:
    """Return every price cell with its desk's ``model_date``.

    A cell is flagged as ``stale`` if its trade date differs from the model date.
    """
    is_date_cell = col("curve") == DATE_INPUT
    model_date = F.max(when(is_date_cell, col("trade_date"))).over(
        Window.partitionBy("desk_id")
    )
    return (
        KeyedTable(workspace, MODEL_INPUTS_SPEC)
        .read()
        .withColumn("model_date", model_date)
        .filter(~is_date_cell)
        .withColumn("stale", col("trade_date") != col("model_date"))
    )


def take_snapshot(workspace: Workspace, trade_date: dt.date) -> None:
    """Overwrite the ``trade_date`` snapshot with the models currently at that date.

    If no model is at that date, an empty snapshot is written.

    When a past date is reprocessed, a model may contain cells written for a later date. These are
    restored from the latest earlier snapshot that contains them, or omitted if there is none.
    """
    columns = [*MODEL_CELL, "trade_date", "strip", "price"]
    cells_df = (
        read_published_cells(workspace)
        .filter(col("model_date") == trade_date)
        .select(columns)
    )
    is_later = col("trade_date") > trade_date
    if not KeyedTable(workspace, MODEL_INPUTS_SPEC).read().filter(is_later).isEmpty():
        history_df = read_snapshots(workspace).filter(col("snapshot_date") < trade_date)
        overwritten_df = history_df.join(
            cells_df.filter(is_later), list(MODEL_CELL), "left_semi"
        )
        restored_df = get_latest_rows(
            overwritten_df, MODEL_CELL, ["snapshot_date"]
        ).select(columns)
        cells_df = cells_df.filter(~is_later).union(restored_df)
    snapshot_df = cells_df.withColumn("label", snapshot_label(lit(trade_date)))
    snapshot_df.write.mode("overwrite").parquet(
        f"{_claim_history_path(workspace)}/snapshot_date={trade_date}"
    )


def write_snapshots(workspace: Workspace, snapshots_df: DataFrame) -> None:
    """Write snapshots, overwriting only the date partitions present in ``snapshots_df``."""
    (
        conform_to_schema(snapshots_df, MODEL_SNAPSHOTS_SCHEMA)
        .hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(_claim_history_path(workspace))
    )


def read_snapshots(workspace: Workspace) -> DataFrame:
    history_df = workspace.spark.read.schema(MODEL_SNAPSHOTS_SCHEMA).parquet(
        _claim_history_path(workspace)
    )
    return history_df.select(MODEL_SNAPSHOTS_SCHEMA.names)


def _claim_history_path(workspace: Workspace) -> str:
    return claim_folder(workspace.spark, workspace.table_path("model_history"))
