"""Queries that read, validate and load exchange settlement files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.config import GAS, MARKETS, POWER, Market
from wattledger.files import materialize_scan
from wattledger.jobs import curve_load, database_sync
from wattledger.jobs.archive import archive_drop_folders
from wattledger.jobs.curve_load import CurveTable
from wattledger.learning.anomalies import score_settlements
from wattledger.operators import quotes
from wattledger.operators.curves import get_accepted_curves, pivot_curves_per_file
from wattledger.plans.inputs import Inputs
from wattledger.quality import settlements as checks
from wattledger.schemas import TABLE_SCHEMAS, build_curve_schema
from wattledger.sinks.ledgers import quarantine_invalid_rows
from wattledger.sources.database import Database
from wattledger.sources.drop_folder import DropFolder
from wattledger.storage import Workspace
from wattledger.streaming import settlements as streams

AUDIT_TIMESTAMP = dt.datetime(2023, 1, 10, tzinfo=dt.timezone.utc)


def gas_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the backlog into wide gas rows with their source file. Modifies no tables."""
    return _get_new_curve_rows(Inputs(spark, data_dir), GAS)


def power_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the backlog into wide power rows with their source file. Modifies no tables."""
    return _get_new_curve_rows(Inputs(spark, data_dir), POWER)


def gas_curve_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending workbooks from the drop folders and return the updated gas curves."""
    return _load_workbooks(Inputs(spark, data_dir), GAS)


def power_curve_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending workbooks from the drop folders and return the updated power curves."""
    return _load_workbooks(Inputs(spark, data_dir), POWER)


def gas_curve_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the gas curves from the settlement backlog, including corrections."""
    data = Inputs(spark, data_dir)
    return curve_load.backfill_curves(
        _create_curve_table(data, GAS), *data.settlement_backlog
    )


def power_curve_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the power curves from the settlement backlog, including corrections."""
    data = Inputs(spark, data_dir)
    return curve_load.backfill_curves(
        _create_curve_table(data, POWER), *data.settlement_backlog
    )


def stream_gas_curve_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert of the pending workbooks and return the updated gas curves."""
    data = Inputs(spark, data_dir)
    return streams.upsert_workbooks(
        _create_curve_table(data, GAS), data.stream("drop_files"), data.legs
    )


def stream_power_curve_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert of the settlement backlog and return the updated power curves."""
    data = Inputs(spark, data_dir)
    stream_df = data.stream("settlement_rows")
    return streams.upsert_settlement_rows(
        _create_curve_table(data, POWER), stream_df, data.legs, data
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the settlement files and return the latest price for each contract."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "quote_board")
    return streams.track_latest_quotes(
        workspace, data.stream("settlement_rows"), data.legs, data
    )


def stream_drop_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest settlement workbooks from the drop folders and return the ingestion ledger."""
    workspace = Inputs(spark, data_dir).with_drop_folders("ingest")
    return streams.ingest_drop_folders(workspace).select(
        "source_file", "desk_id", "market", "size_bytes", "readable", "sheet_rows"
    )


def settlement_workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from the pending gas and power workbooks, quarantining unreadable files."""
    workspace = Inputs(spark, data_dir).with_drop_folders("workbook_scan")
    folder = DropFolder(workspace)
    listing = folder.listing(workspace)
    gas_df, power_df = (
        folder.settlement_rows(listing, market) for market in (GAS, POWER)
    )
    scanned_df = materialize_scan(workspace, gas_df.unionByName(power_df))
    valid_df = quarantine_invalid_rows(
        workspace, "workbooks", scanned_df, quotes.SETTLEMENT_FILE
    )
    return _move_key_columns_first(
        valid_df.select(TABLE_SCHEMAS["settlement_rows"].names),
        "source_file",
        "row_index",
    )


def gas_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually edited gas curve CSV files and return the staging table."""
    staged_df = curve_load.stage_curve_csv(
        Inputs(spark, data_dir).with_drop_folders("csv_load"), GAS
    )
    return _move_key_columns_first(
        staged_df.drop("modified_at"), "source_file", "primary_key"
    )


def gas_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manually edited CSV files and return the gas curves, re-exported for editing."""
    data = Inputs(spark, data_dir)
    return curve_load.upsert_curve_csv(
        _create_curve_table(data, GAS, data.with_drop_folders("csv_upsert"))
    )


def database_curve_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending workbooks and return the database's curves with each row's change type."""
    data = Inputs(spark, data_dir)
    workspace = data.with_drop_folders("database_curves")
    seeds = {market: data[market.table] for market in MARKETS}
    database = Database.from_conf(workspace)
    merged_df = database_sync.upsert_waiting_workbooks(
        workspace, database, data.legs, seeds
    )
    trailing_cols = ("primary_key", "change_kind")
    return merged_df.select(*merged_df.drop(*trailing_cols).columns, *trailing_cols)


def drop_folder_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the drop folders and return the outcome for each file."""
    data = Inputs(spark, data_dir)
    outcomes_df = archive_drop_folders(data.with_drop_folders("archive"), data.legs)
    return outcomes_df.select(
        "source_file", "desk_id", "outcome", "curve_rows", "destination"
    )


def peak_offpeak_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the peak and off-peak prices of each power hub in the settlement files."""
    return quotes.peak_offpeak_pairs(Inputs(spark, data_dir)["settlement_rows"])


def staging_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that would cause a load to reject a settlement file."""
    return checks.find_staging_key_violations(
        *Inputs(spark, data_dir).settlement_backlog
    )


def filled_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files with blank trade dates and the date imputed for those rows on load."""
    return checks.summarize_filled_trade_dates(
        Inputs(spark, data_dir)["settlement_rows"]
    )


def unmapped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped hub/product pairs that loads skip, suggesting a leg for likely typos."""
    return checks.unmapped_products(*Inputs(spark, data_dir).settlement_backlog)


def settlement_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correction history of every settlement price."""
    return checks.build_price_history(*Inputs(spark, data_dir).settlement_backlog)


def curves_as_known(
    spark: SparkSession, data_dir: str, moment: dt.datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Return each desk's latest curves as of ``moment``."""
    return checks.curves_as_known(*Inputs(spark, data_dir).settlement_backlog, moment)


def gas_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the gas backlog upsert, counting what it would insert, update and set to null."""
    data = Inputs(spark, data_dir)
    return checks.preview_upsert(_get_new_curve_rows(data, GAS), data["gas_store"], GAS)


def approx_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct contracts and files per hub in the backlog, to size a load."""
    return checks.estimate_backlog(Inputs(spark, data_dir)["settlement_rows"])


def settlement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each incoming settlement price from the stored history."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "anomaly_scores")
    return score_settlements(workspace, *data.settlement_backlog, data.curves)


def _get_new_curve_rows(data: Inputs, market: Market) -> DataFrame:
    workspace = Workspace.fresh(data.spark, "curve_rows")
    accepted_df = get_accepted_curves(
        workspace.materialize(pivot_curves_per_file(*data.settlement_backlog, market))
    )
    return accepted_df.select(*build_curve_schema(market).names, "source_file")


def _load_workbooks(data: Inputs, market: Market) -> DataFrame:
    table = _create_curve_table(data, market, data.with_drop_folders("curves"))
    return curve_load.load_waiting_workbooks(table, data.legs)


def _create_curve_table(
    data: Inputs, market: Market, workspace: Workspace | None = None
) -> CurveTable:
    workspace = workspace or Workspace.fresh(data.spark, "curves")
    return CurveTable(workspace, market, seed=data[market.table])


def _move_key_columns_first(df: DataFrame, *key: str) -> DataFrame:
    return df.select(*key, *df.drop(*key).columns)
