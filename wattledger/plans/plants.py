"""Queries on plant workbooks and the daily report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import daily_report as jobs
from wattledger.jobs import database_sync
from wattledger.jobs.plant_reports import run_mail_to_report
from wattledger.learning.clusters import cluster_plants
from wattledger.learning.forecasts import forecast_generation
from wattledger.operators.daily import backlog_days, backlog_report
from wattledger.operators.effort import repartition_for_fan_out
from wattledger.operators.intervals import with_daily_peak
from wattledger.plans.inputs import Inputs
from wattledger.quality import sheets as checks
from wattledger.quality.report import preview_report_upsert
from wattledger.reports import plants as reports
from wattledger.reports import valuation
from wattledger.schemas import DAILY_REPORT_SCHEMA
from wattledger.sinks.ledgers import quarantine_invalid_rows, record
from wattledger.sources import mail
from wattledger.sources.database import Database
from wattledger.sources.workbooks import PLANT_SHEET_SPECS, scan_workbooks
from wattledger.storage import Workspace
from wattledger.streaming import plants as streams


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report rows from the backlog, each with its source file. Modifies no tables."""
    data = Inputs(spark, data_dir)
    scratch = Workspace.fresh(spark, "report_rows")
    days = scratch.materialize(
        backlog_days(data["revenue_rows"], data["generation_rows"])
    )
    report_rows = backlog_report(days, data.prices, data["plants"])
    return report_rows.select(*DAILY_REPORT_SCHEMA.names, "source_file")


def daily_report_from_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each plant's latest emailed workbook and return the updated daily report."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "daily_report")
    return jobs.report_from_mail(
        workspace,
        data["mail_messages"],
        data["price_responses"],
        data["plants"],
        data["daily_store"],
    )


def mail_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each plant's latest emailed workbook and return the spreadsheet report lines."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "plant_reports")
    return run_mail_to_report(
        workspace,
        data["mail_messages"],
        data["price_responses"],
        data["plants"],
        data["daily_store"],
    )


def report_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the backlog upsert's inserts, updates and nulled values. Modifies no tables."""
    batch = Workspace.fresh(spark, "report_preview").materialize(
        daily_report(spark, data_dir)
    )
    return preview_report_upsert(batch, Inputs(spark, data_dir)["daily_store"])


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily report from overlapping workbooks and return the result."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "daily_report")
    return jobs.backfill_report(
        workspace, *data.plant_backlog, seed=data["daily_store"]
    )


def database_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog into the database report and return each row with its change type."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "database_report")
    database = Database.from_conf(workspace)
    report_rows = jobs.backlog_rows(workspace, workspace, *data.plant_backlog)
    return database_sync.upsert_report(
        workspace, database, report_rows, seed=data["daily_store"]
    )


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all emailed workbooks into the daily report and return the result."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "daily_report")
    messages = data.stream("mail_messages")
    return streams.upsert_mailed_reports(
        workspace,
        messages,
        data["price_responses"],
        data["plants"],
        data["daily_store"],
    )


def stream_month_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the revenue stream by plant and month, counting restated days once."""
    revenue_rows = Inputs(spark, data_dir).stream("revenue_rows")
    return streams.track_monthly_revenue(
        Workspace.fresh(spark, "monthly_revenue"), revenue_rows
    )


def latest_mail_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the first attachment of each mail folder's latest message and return its metadata."""
    latest_attachments = mail.get_latest_attachments(
        Inputs(spark, data_dir)["mail_messages"]
    )
    return mail.save_attachments(
        Workspace.fresh(spark, "mail"), latest_attachments
    ).drop("path")


def mail_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both sheets of every emailed workbook, quarantining unreadable attachments."""
    attachments = mail.extract_first_attachments(
        Inputs(spark, data_dir)["mail_messages"]
    )
    workspace = Workspace.fresh(spark, "mail")
    workbooks = repartition_for_fan_out(
        attachments.select("message_id", "file_bytes"), "message_id"
    )
    scan = scan_workbooks(workbooks, PLANT_SHEET_SPECS)
    return quarantine_invalid_rows(
        workspace, "messages", workspace.materialize(scan), ["message_id"]
    )


def generation_with_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current generation intervals with each day's peak output."""
    return with_daily_peak(Inputs(spark, data_dir).generation)


def sheet_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid sheet rows for their senders to fix and return the quarantine table."""
    invalid_rows = checks.find_invalid_rows(Inputs(spark, data_dir).sheet_rows)
    workspace = Workspace.fresh(spark, "sheet_checks")
    return record(
        workspace,
        "quarantined_sheet_rows",
        invalid_rows,
        ["sheet", "source_file", "row_index"],
    )


def sheet_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's grand total with the sum of its intervals."""
    return checks.reconcile_totals(Inputs(spark, data_dir).sheet_rows)


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in meter readings, which cause daily generation to be understated."""
    data = Inputs(spark, data_dir)
    return checks.meter_gaps(data.generation, data["plants"])


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that later workbooks made to previously reported daily revenue."""
    return checks.revenue_restatements(Inputs(spark, data_dir)["revenue_rows"])


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each plant's stored daily report."""
    return checks.missing_report_days(Inputs(spark, data_dir)["daily_store"])


def shadow_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's paid revenue with the value of its output at node prices."""
    data = Inputs(spark, data_dir)
    return checks.shadow_settlement(
        data.revenue, data.generation, data.prices, data["plants"]
    )


def month_to_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's month-to-date metrics for every stored day."""
    return reports.compute_month_to_date(Inputs(spark, data_dir)["daily_store"])


def monthly_fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet totals by month, hub and technology, with subtotals."""
    data = Inputs(spark, data_dir)
    return reports.build_fleet_rollup(data["daily_store"], data["plants"])


def rolling_plant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's trailing 30-day revenue, realized price and capacity factor."""
    data = Inputs(spark, data_dir)
    return reports.compute_trailing_performance(data["daily_store"], data["plants"])


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's top five days by revenue and their share of its total."""
    return reports.top_revenue_days(Inputs(spark, data_dir)["daily_store"])


def monthly_capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's monthly generation-weighted price with the unweighted hub average."""
    data = Inputs(spark, data_dir)
    return reports.compute_capture_prices(data.generation, data.prices, data["plants"])


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 16 hours in which a plant had zero output."""
    return reports.outage_episodes(Inputs(spark, data_dir).generation)


def approx_output_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plant's output quantiles by hour of day, for sizing hedges."""
    return reports.estimate_output_quantiles(Inputs(spark, data_dir).generation)


def report_with_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's daily realized price with the front-month gas price as of that day."""
    data = Inputs(spark, data_dir)
    return valuation.report_with_gas_price(
        data["daily_store"], data["plants"], data["gas_store"]
    )


def forward_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each Houston plant's monthly revenue from its desk's latest forward curve."""
    data = Inputs(spark, data_dir)
    return valuation.forecast_revenue(
        data["daily_store"], data["plants"], data["power_store"]
    )


def forward_revenue_at_risk(
    spark: SparkSession, data_dir: str, tail_share: Decimal = valuation.TAIL_PROBABILITY
) -> DataFrame:
    """Compute value at risk for each desk's expected forward revenue over one settlement."""
    data = Inputs(spark, data_dir)
    tables = data["daily_store"], data["plants"], data["power_store"]
    return valuation.compute_revenue_at_risk(*tables, tail_share)


def plant_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plants into four peer groups by average daily generation profile."""
    return cluster_plants(
        Workspace.fresh(spark, "clusters"), Inputs(spark, data_dir).generation
    )


def daily_generation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day generation forecasts and actuals for each plant's last week."""
    data = Inputs(spark, data_dir)
    workspace = Workspace.fresh(spark, "generation_forecast")
    return forecast_generation(workspace, data["daily_store"], data["plants"])
