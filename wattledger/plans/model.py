"""Queries that build inputs for and report on the desks' financial models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import model_refresh as jobs
from wattledger.jobs.curves_to_model import run_curves_to_model
from wattledger.operators import model as operators
from wattledger.plans.inputs import Inputs
from wattledger.quality.curves import audit_rolls
from wattledger.reports import model as reports
from wattledger.sources.tables import get_model_columns
from wattledger.storage import Workspace

TRADE_DATE = dt.date(2022, 12, 16)


def curves_to_model_run(
    spark: SparkSession, data_dir: str, trade_date: dt.date = TRADE_DATE
) -> DataFrame:
    """Load and archive the pending workbooks, then return the cells published to the models."""
    inputs = Inputs(spark, data_dir)
    workspace = inputs.with_drop_folders("curves_to_model")
    return run_curves_to_model(
        workspace, inputs.legs, trade_date, inputs["gas_store"], inputs["power_store"]
    )


def model_refresh(
    spark: SparkSession, data_dir: str, trade_date: dt.date = TRADE_DATE
) -> DataFrame:
    """Publish one trade date to every desk's model, save a snapshot, and return the new cells."""
    curves = Inputs(spark, data_dir).curves
    return jobs.refresh_model(Workspace.fresh(spark, "model"), curves, trade_date)


def model_publish_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay publishing for every trade date in order and return each model cell's final value."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "model")
    return jobs.replay_history(
        workspace, inputs.curves, get_model_columns(inputs.legs)
    ).drop("cell")


def model_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot of each desk's model inputs for every trade date."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "model")
    return jobs.rebuild_snapshots(
        workspace, inputs.curves, get_model_columns(inputs.legs)
    )


def model_inputs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expiry-adjusted model curves for every stored trade date, for backtesting."""
    inputs = Inputs(spark, data_dir)
    return operators.model_inputs(inputs.curves, get_model_columns(inputs.legs))


def model_input_sheet(
    spark: SparkSession, data_dir: str, trade_date: dt.date = TRADE_DATE
) -> DataFrame:
    """Pivot one trade date's five curves into the layout of the model's input sheet."""
    curves = Inputs(spark, data_dir).curves
    return operators.pivot_to_sheet(
        operators.model_inputs(curves, trade_date=trade_date)
    )


def model_key_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's prices, margin and data quality after every refresh."""
    model_inputs = model_inputs_history(spark, data_dir)
    return reports.build_key_data_report(
        Workspace.fresh(spark, "key_data"), model_inputs
    )


def model_curve_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model curve's front month, next twelve months and daily change."""
    return reports.build_curve_digest(Inputs(spark, data_dir).curves)


def expiry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicable Henry Hub expiry for each trade date and whether it has passed."""
    return operators.build_expiry_lookup(Inputs(spark, data_dir).curves)


def expiry_roll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contracts dropped by the Henry Hub roll and flag those that have not expired."""
    return audit_rolls(Inputs(spark, data_dir)["gas_store"])
