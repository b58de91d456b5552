"""Streaming jobs for hourly prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from wattledger.functions.measures import mean
from wattledger.jobs.daily_report import answered_records
from wattledger.operators import prices
from wattledger.operators.fleet import group_plant_ids
from wattledger.operators.keys import upsert_rows
from wattledger.operators.latest import get_latest_rows
from wattledger.operators.prices import LOCATION_DAY, PRICE_KEY, PRICE_ORDER
from wattledger.operators.runs import find_runs
from wattledger.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    MEASURE_DECIMAL,
    STRING,
    TOTAL_DECIMAL,
    schema,
)
from wattledger.sinks.keyed_table import (
    KeyedTable,
    TableSpec,
    partition_by_utc_week,
    partition_by_week,
)
from wattledger.storage import Workspace
from wattledger.streaming.runner import process_available_batches

SPIKE_THRESHOLD = Decimal(150)
ALERT_SESSION_GAP = dt.timedelta(hours=3)

HOURLY_BASIS_SPEC = TableSpec(
    name="hourly_basis",
    schema=schema(
        plant_id=LONG,
        ts_utc=TIMESTAMP,
        price_date=DATE,
        hub_lmp=MEASURE_DECIMAL,
        node_lmp=MEASURE_DECIMAL,
        basis=TOTAL_DECIMAL,
    ),
    keys=("plant_id", "ts_utc"),
    partition=partition_by_utc_week("ts_utc"),
)

DAILY_RANGES_SPEC = TableSpec(
    name="daily_price_ranges",
    schema=schema(
        location_code=STRING,
        price_date=DATE,
        records=LONG,
        priced_hours=LONG,
        lmp_min=MEASURE_DECIMAL,
        lmp_max=MEASURE_DECIMAL,
        lmp_mean=DOUBLE,
    ),
    keys=LOCATION_DAY,
    partition=partition_by_week("price_date"),
)

SPIKES_SPEC = TableSpec(
    name="price_spikes",
    schema=schema(location_code=STRING, ts_utc=TIMESTAMP, max_lmp=MEASURE_DECIMAL),
    keys=PRICE_KEY,
    partition=partition_by_utc_week("ts_utc"),
    version=("max_lmp",),
)

ALERTS_SPEC = TableSpec(
    name="price_alerts",
    schema=schema(
        location_code=STRING,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        spike_hours=LONG,
        max_lmp=MEASURE_DECIMAL,
    ),
    keys=("location_code", "first_ts"),
    partition=partition_by_utc_week("first_ts"),
)


def track_hourly_basis(
    workspace: Workspace, price_records: DataFrame, plants: DataFrame
) -> DataFrame:
    """Join node and hub prices from a stream of records and return the hourly basis table.

    Prices are stored indefinitely, so either side of the join can arrive late. Every timestamp in
    a batch is joined again, so a revised hub price propagates to all plants on that hub.
    """
    price_table = _get_price_table(workspace, HOURLY_BASIS_SPEC)
    basis_table = KeyedTable(workspace, HOURLY_BASIS_SPEC)
    plant_groups = group_plant_ids(plants, prices.NODE_AND_HUB)

    def process_batch(batch: DataFrame, _: int, scratch: Workspace) -> None:
        incoming_prices = scratch.materialize(
            prices.get_latest_prices(prices.parse_price_records(batch))
        )
        price_table.upsert(incoming_prices)
        affected_timestamps = incoming_prices.select("ts_utc").distinct()
        affected_prices = price_table.read_around(incoming_prices).join(
            affected_timestamps, "ts_utc", "left_semi"
        )
        node_hub_prices = prices.join_node_hub_prices(affected_prices, plant_groups)
        basis_table.upsert(node_hub_prices.withColumn("plant_id", explode("plant_ids")))

    process_available_batches(
        workspace, HOURLY_BASIS_SPEC.name, price_records, process_batch
    )
    return basis_table.read()


def track_daily_ranges(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Update and return each location's daily min, max and mean price from a stream of responses.

    Affected days are recomputed from the latest prices, so a superseded min or max is discarded.
    A correction can also move an hour to another day. Its previous day is looked up in the stored
    prices, so those must be updated last. Days left with zero ``records`` are filtered out.
    """
    price_table = _get_price_table(workspace, DAILY_RANGES_SPEC)
    ranges_table = KeyedTable(workspace, DAILY_RANGES_SPEC)
    day_keys = list(LOCATION_DAY)

    def process_batch(batch: DataFrame, _: int, scratch: Workspace) -> None:
        records = answered_records(workspace, scratch, batch)
        incoming_prices = scratch.materialize(prices.get_latest_prices(records))
        matched_prices = price_table.read_around(incoming_prices).join(
            incoming_prices, list(PRICE_KEY), "left_semi"
        )
        affected_days = (
            incoming_prices.select(day_keys)
            .union(matched_prices.select(day_keys))
            .distinct()
        )
        min_date, max_date = affected_days.select(
            F.min("price_date"), F.max("price_date")
        ).first()
        prices_in_range = price_table.read().filter(
            col("price_date").between(min_date, max_date)
        )
        affected_prices = prices_in_range.join(affected_days, day_keys, "left_semi")
        latest_prices = prices.get_latest_prices(
            affected_prices.unionByName(incoming_prices)
        )
        ranges_table.upsert(
            affected_days.join(latest_prices, day_keys, "left")
            .groupBy(day_keys)
            .agg(
                count("ts_utc").alias("records"),
                count("rt_lmp").alias("priced_hours"),
                F.min("rt_lmp").alias("lmp_min"),
                F.max("rt_lmp").alias("lmp_max"),
                mean("rt_lmp").alias("lmp_mean"),
            )
        )
        price_table.upsert(incoming_prices)

    process_available_batches(
        workspace, DAILY_RANGES_SPEC.name, responses, process_batch
    )
    return ranges_table.read().filter("records > 0").drop("records")


def track_spike_alerts(
    workspace: Workspace, price_records: DataFrame, threshold: Decimal = SPIKE_THRESHOLD
) -> DataFrame:
    """Sessionize streamed prices at or above ``threshold`` into alerts and return the alerts.

    An alert ends after a three-hour gap, and price revisions do not retract it. A late spike can
    merge two alerts, so alerts near a batch's time range are rebuilt from the stored spikes. An
    alert merged into another is soft-deleted by setting ``spike_hours`` to 0 and filtered out.
    """
    spikes_table = KeyedTable(workspace, SPIKES_SPEC)
    alerts_table = KeyedTable(workspace, ALERTS_SPEC)

    def read_current_alerts() -> DataFrame:
        return alerts_table.read().filter("spike_hours > 0")

    def process_batch(batch: DataFrame, _: int, scratch: Workspace) -> None:
        spike_prices = prices.parse_price_records(
            batch.filter(col("rt_lmp") >= threshold)
        )
        incoming_spikes = scratch.materialize(
            spike_prices.dropna(subset=PRICE_KEY)
            .groupBy(*PRICE_KEY)
            .agg(F.max("rt_lmp").alias("max_lmp"))
        )
        incoming_spans = incoming_spikes.selectExpr(
            "location_code", "ts_utc AS first_ts", "ts_utc AS last_ts"
        )
        affected_alerts = _filter_near_spans(
            read_current_alerts(),
            "first_ts",
            "last_ts",
            incoming_spans,
            ALERT_SESSION_GAP,
        )
        stored_spikes = _filter_near_spans(
            spikes_table.read(), "ts_utc", "ts_utc", affected_alerts, dt.timedelta(0)
        )
        rebuilt_alerts = _sessionize_spikes(
            get_latest_rows(
                stored_spikes.unionByName(incoming_spikes), PRICE_KEY, ["max_lmp"]
            )
        )
        tombstones = affected_alerts.withColumn("spike_hours", lit(0))
        changes = scratch.materialize(
            upsert_rows(tombstones, rebuilt_alerts, ALERTS_SPEC.keys)
        )
        spikes_table.upsert(incoming_spikes)
        alerts_table.upsert(changes)

    process_available_batches(workspace, ALERTS_SPEC.name, price_records, process_batch)
    return read_current_alerts()


def _filter_near_spans(
    df: DataFrame, start_col: str, end_col: str, spans: DataFrame, margin: dt.timedelta
) -> DataFrame:
    """Return the rows within ``margin`` of the overall time range of their location's ``spans``.

    The global bounds are also applied as literal filters so that the scan can skip other weeks.
    """
    margin_micros = margin // dt.timedelta(microseconds=1)
    bounds = [
        (unix_micros(F.min("first_ts")) - margin_micros).alias("since"),
        (unix_micros(F.max("last_ts")) + margin_micros).alias("until"),
    ]

    def overlaps(since: Column, until: Column) -> Column:
        since, until = (timestamp_micros(bound.cast(LONG)) for bound in (since, until))
        return (col(end_col) >= since) & (col(start_col) <= until)

    global_bounds = map(lit, spans.select(bounds).first())
    return (
        df.filter(overlaps(*global_bounds))
        .join(spans.groupBy("location_code").agg(*bounds), "location_code")
        .filter(overlaps(col("since"), col("until")))
        .select(df.columns)
    )


def _sessionize_spikes(spikes: DataFrame) -> DataFrame:
    runs = find_runs(
        spikes.withColumn("week", expr(partition_by_utc_week("ts_utc"))),
        ["location_code"],
        "ts_utc",
        max_gap=ALERT_SESSION_GAP - dt.timedelta.resolution,
        measures={"max_lmp": F.max},
        block="week",
    )
    column_mapping = {
        "run_start": "first_ts",
        "run_end": "last_ts",
        "run_length": "spike_hours",
    }
    return runs.withColumnsRenamed(column_mapping)


def _get_price_table(workspace: Workspace, output_spec: TableSpec) -> KeyedTable:
    """Return the state table of latest prices for the stream that writes ``output_spec``."""
    price_schema = schema(
        location_code=STRING,
        ts_utc=TIMESTAMP,
        fetched_at=TIMESTAMP,
        rt_lmp=MEASURE_DECIMAL,
        price_date=DATE,
    )
    price_spec = TableSpec(
        f"{output_spec.name}_prices",
        price_schema,
        PRICE_KEY,
        partition_by_utc_week("ts_utc"),
        PRICE_ORDER,
    )
    return KeyedTable(workspace, price_spec)
