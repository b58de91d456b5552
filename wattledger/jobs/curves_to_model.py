"""End-to-end evening job that loads the curves and refreshes the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from wattledger.config import GAS, POWER
from wattledger.jobs.archive import archive_files
from wattledger.jobs.curve_load import CurveBatch, CurveTable
from wattledger.jobs.model_refresh import refresh_model
from wattledger.operators.curves import union_markets
from wattledger.sources.drop_folder import DropFolder
from wattledger.sources.tables import get_model_columns
from wattledger.storage import Workspace, scratch_space


def run_curves_to_model(
    space: Workspace,
    legs: DataFrame,
    trade_date: dt.date,
    gas_seed: DataFrame | None = None,
    power_seed: DataFrame | None = None,
) -> DataFrame:
    """Load power, load gas, archive the files and refresh the models; return the new cells.

    If a stage fails, later stages do not run. The folders are listed once, so files that arrive
    mid-run are picked up by the next run. Files are moved only after both tables are written.
    """
    folder = DropFolder(space)
    power_table = CurveTable(space, POWER, power_seed)
    gas_table = CurveTable(space, GAS, gas_seed)
    with scratch_space(space.spark) as scratch:
        listing = folder.listing(scratch)
        batches = []
        for table in (power_table, gas_table):
            settlement_rows = folder.settlement_rows(listing, table.market)
            batches.append(
                CurveBatch.of_workbooks(scratch, settlement_rows, legs, table.market)
            )
            table.apply(batches[-1], export=True)
        archive_files(folder, scratch, listing, batches)
    curves = union_markets(gas_table.read(), power_table.read())
    return refresh_model(space, curves, trade_date, get_model_columns(legs))
