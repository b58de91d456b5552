"""Refresh the desks' financial models from the curve tables.

``curves`` is always the output of ``union_markets``. A desk and date with no Henry Hub expiry is
recorded in ``ledgers/quarantined_model_dates`` before any output is written, and produces no cells.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from wattledger.config import MODEL_COLUMNS
from wattledger.operators import model
from wattledger.operators.curves import DESK_DATE
from wattledger.sinks import model_store
from wattledger.sinks.csv_export import export_csv
from wattledger.sinks.keyed_table import KeyedTable
from wattledger.sinks.ledgers import quarantine_invalid_rows
from wattledger.storage import Workspace, scratch_space


def refresh_model(
    space: Workspace,
    curves: DataFrame,
    trade_date: dt.date,
    model_columns: Mapping[str, str] = MODEL_COLUMNS,
) -> DataFrame:
    """Publish one trade date, snapshot the refreshed models, and return the new cells."""
    with scratch_space(space.spark) as scratch:
        expiries = scratch.materialize(model.build_expiry_lookup(curves, trade_date))
        quarantine_invalid_rows(
            space, "model_dates", model.find_rejected_dates(expiries), DESK_DATE
        )
        inputs = model.model_inputs(curves, model_columns, trade_date, expiries)
        cells = KeyedTable(space, model_store.MODEL_INPUTS_SPEC).stage(inputs)
    model_store.publish(space, cells)
    model_store.take_snapshot(space, trade_date)
    return cells


def replay_history(
    space: Workspace,
    curves: DataFrame,
    model_columns: Mapping[str, str] = MODEL_COLUMNS,
) -> DataFrame:
    """Backfill the models in a single write, equivalent to publishing every stored date in order.

    Returns all published cells, including stale ones.
    """
    quarantine_invalid_rows(
        space,
        "model_dates",
        model.find_rejected_dates(model.build_expiry_lookup(curves)),
        DESK_DATE,
    )
    with scratch_space(space.spark) as scratch:
        cells = scratch.materialize(
            model.get_latest_cells(model.model_inputs(curves, model_columns))
        )
        model_store.publish(space, cells)
    return model_store.read_published_cells(space)


def rebuild_snapshots(
    space: Workspace,
    curves: DataFrame,
    model_columns: Mapping[str, str] = MODEL_COLUMNS,
) -> DataFrame:
    """Write a snapshot for every stored trade date and return the snapshot history."""
    with scratch_space(space.spark) as scratch:
        inputs = scratch.materialize(
            model.model_inputs(curves, model_columns).drop("cell")
        )
        model_store.write_snapshots(space, model.build_snapshot_history(inputs))
    return model_store.read_snapshots(space)


def export_sheets(
    space: Workspace, model_columns: Mapping[str, str] = MODEL_COLUMNS
) -> str:
    """Export the published cells as CSV in the model's layout, so a workbook can link to them."""
    sheets = model.pivot_to_sheet(
        model_store.read_published_cells(space), model_columns
    )
    return export_csv(space, "model_sheets", sheets, ["desk_id", "sheet_row"])
