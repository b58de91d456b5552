"""Append-only ledger tables, such as those that track quarantined inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattledger.storage import Workspace, exists, list_folder

_QUARANTINE_PREFIX = "quarantined_"


def record(
    workspace: Workspace, name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append rows whose keys are not yet in ``ledgers/<name>`` and return the full ledger.

    Idempotent: retrying a completed or interrupted call appends only the missing rows.
    """
    path = get_ledger_path(workspace, name)
    if exists(workspace.spark, path):
        existing_df = read_ledger(workspace, name, df.schema)
        df = df.join(existing_df, list(keys), "left_anti").select(df.columns)
        if df.isEmpty():
            return existing_df
    df.write.mode("append").parquet(path)
    return read_ledger(workspace, name, df.schema)


def read_ledger(workspace: Workspace, name: str, schema: StructType | str) -> DataFrame:
    """Read a ledger, or return an empty DataFrame if it has not been written yet."""
    path = get_ledger_path(workspace, name)
    if not exists(workspace.spark, path):
        return workspace.spark.createDataFrame([], schema)
    return workspace.spark.read.schema(schema).parquet(path)


def get_ledger_path(workspace: Workspace, name: str) -> str:
    return workspace.path("ledgers", name)


def quarantine_invalid_rows(
    workspace: Workspace, kind: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Record rows with a ``reason`` in ``ledgers/quarantined_<kind>`` and return the valid rows."""
    invalid_df = df.filter("reason IS NOT NULL").select(*keys, "reason")
    record(workspace, _QUARANTINE_PREFIX + kind, invalid_df.hint("rebalance"), keys)
    return df.filter("reason IS NULL").drop("reason")


def read_quarantine(workspace: Workspace, kind: str) -> DataFrame:
    """Return the quarantined inputs of one kind across all runs, each with its ``reason``."""
    return workspace.spark.read.parquet(
        get_ledger_path(workspace, _QUARANTINE_PREFIX + kind)
    )


def list_quarantine_kinds(workspace: Workspace) -> list[str]:
    """List the input kinds that can be passed to ``read_quarantine``."""
    names = list_folder(workspace.spark, workspace.path("ledgers"))
    return [
        name.removeprefix(_QUARANTINE_PREFIX)
        for name in names
        if name.startswith(_QUARANTINE_PREFIX)
    ]
