"""Streaming jobs for plant workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from wattledger.functions.calendar import month_start
from wattledger.functions.measures import total
from wattledger.jobs import daily_report
from wattledger.operators.effort import repartition_for_fan_out
from wattledger.operators.intervals import FILE_ORDER, PLANT_DAY, filter_valid_intervals
from wattledger.operators.latest import get_latest_rows_with_ties
from wattledger.schemas import DATE, TIMESTAMP, LONG, STRING, TOTAL_DECIMAL, schema
from wattledger.sinks.keyed_table import KeyedTable, TableSpec
from wattledger.sources import mail
from wattledger.storage import Workspace, scratch_space
from wattledger.streaming.runner import process_available_batches

# Per-batch partial revenue sums from the latest file for each plant and day.
DAILY_REVENUE_PARTIALS_SPEC = TableSpec(
    name="revenue_day_shares",
    schema=schema(
        plant_id=LONG,
        report_date=DATE,
        batch_id=LONG,
        modified_at=TIMESTAMP,
        source_file=STRING,
        amount=TOTAL_DECIMAL,
    ),
    keys=(*PLANT_DAY, "batch_id"),
    partition="trunc(report_date, 'month')",
)

MONTHLY_REVENUE_SPEC = TableSpec(
    name="monthly_revenue",
    schema=schema(
        plant_id=LONG,
        report_month=DATE,
        days_reported=LONG,
        through_date=DATE,
        gen_revenue=TOTAL_DECIMAL,
    ),
    keys=("plant_id", "report_month"),
    partition="report_month",
)


def upsert_mailed_reports(
    workspace: Workspace,
    messages: DataFrame,
    price_responses: DataFrame,
    plants: DataFrame,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Upsert a stream of emailed reports into the daily report table and return the report.

    Processes every message, unlike the daily job, which reads only the latest one.
    """
    table = KeyedTable(workspace, daily_report.REPORT_TABLE, seed)
    with scratch_space(workspace.spark) as run_scratch:
        node_days = run_scratch.materialize(
            daily_report.answered_node_days(
                workspace, run_scratch, price_responses, plants
            )
        )

        def process_batch(batch: DataFrame, _: int, scratch: Workspace) -> None:
            attachments = repartition_for_fan_out(
                mail.extract_first_attachments(batch), "message_id"
            )
            report_rows = daily_report.mailed_rows(
                workspace, scratch, attachments, plants, node_days
            )
            table.upsert(table.stage(report_rows))

        process_available_batches(workspace, "mailed_reports", messages, process_batch)
    return daily_report.read_report(table)


def track_monthly_revenue(workspace: Workspace, revenue_rows: DataFrame) -> DataFrame:
    """Update and return each plant's month-to-date revenue from a stream of sheet rows.

    A newer file replaces a day's revenue, while rows from one file may span several batches and
    must be summed. Daily partial sums are therefore stored per batch, making replays idempotent.
    """
    partials_table = KeyedTable(workspace, DAILY_REVENUE_PARTIALS_SPEC)
    monthly_table = KeyedTable(workspace, MONTHLY_REVENUE_SPEC)

    def process_batch(batch: DataFrame, batch_id: int, scratch: Workspace) -> None:
        incoming_partials = scratch.materialize(
            filter_valid_intervals(batch)
            .groupBy(*PLANT_DAY, *FILE_ORDER)
            .agg(total("amount").alias("amount"))
            .withColumn("batch_id", lit(batch_id).cast(LONG))
        )

        def merge_partials(stored_partials: DataFrame) -> DataFrame:
            prior_partials = stored_partials.filter(col("batch_id") != batch_id)
            return get_latest_rows_with_ties(
                prior_partials.unionByName(incoming_partials), PLANT_DAY, FILE_ORDER
            )

        partials_table.rewrite(incoming_partials, merge_partials)
        monthly_table.upsert(
            partials_table.read_around(incoming_partials)
            .groupBy("plant_id", month_start("report_date").alias("report_month"))
            .agg(
                count_distinct("report_date").alias("days_reported"),
                F.max("report_date").alias("through_date"),
                total("amount").alias("gen_revenue"),
            )
        )

    process_available_batches(
        workspace, MONTHLY_REVENUE_SPEC.name, revenue_rows, process_batch
    )
    return monthly_table.read()
