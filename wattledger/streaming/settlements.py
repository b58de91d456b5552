"""Streaming jobs for settlement files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from wattledger.config import MARKETS
from wattledger.files import materialize_scan
from wattledger.jobs.curve_load import CurveBatch, CurveTable
from wattledger.operators.curves import CONTRACT
from wattledger.operators.effort import repartition_for_fan_out, estimate_partitions
from wattledger.operators.latest import get_latest_rows
from wattledger.operators.quotes import (
    QUOTE_ORDER,
    SETTLEMENT_FILE,
    file_market,
    get_leg_quotes,
)
from wattledger.schemas import (
    DATE,
    TIMESTAMP,
    LONG,
    MEASURE_DECIMAL,
    TABLE_SCHEMAS,
    STRING,
    schema,
)
from wattledger.sinks.keyed_table import (
    KeyedTable,
    TableSpec,
    partition_by_hash,
    conform_to_schema,
)
from wattledger.sinks.ledgers import get_ledger_path, read_ledger, record
from wattledger.sources.drop_folder import ARCHIVE_DIR, QUARANTINE_DIR, DropFolder
from wattledger.sources.tables import ParquetCatalog, read_parquet_stream
from wattledger.sources.workbooks import scan_settlement_workbooks
from wattledger.storage import Workspace, claim_folder, scratch_space
from wattledger.streaming.runner import process_available_batches

LATEST_QUOTES_SPEC = TableSpec(
    name="latest_quotes",
    schema=schema(
        desk_id=LONG,
        leg=STRING,
        strip=DATE,
        trade_date=DATE,
        price=MEASURE_DECIMAL,
        source_file=STRING,
        modified_at=TIMESTAMP,
        row_index=LONG,
    ),
    keys=CONTRACT,
    partition=partition_by_hash("desk_id"),
    version=("trade_date", *QUOTE_ORDER),
)

_INGESTED_FILES_SCHEMA = (
    "desk_id long, source_file string, modified_at timestamp, market string, size_bytes long, "
    "readable boolean, sheet_rows long, reason string"
)


def ingest_drop_folders(workspace: Workspace) -> DataFrame:
    """Ingest each pending gas and power workbook once into the ``settlement_rows`` table.

    Returns the ledger of all files ingested so far. A file is moved out of its drop folder only
    after its rows and its ledger entry are committed.

    The stream reads an arrivals ledger that each run appends to from the folder listing. Streaming
    the folder directly would miss empty files and corrections that reuse a file name.
    """
    drop_folder = DropFolder(workspace)
    file_keys = list(SETTLEMENT_FILE)
    table_path = claim_folder(workspace.spark, workspace.table_path("settlement_rows"))

    def process_batch(batch: DataFrame, batch_id: int, scratch: Workspace) -> None:
        scans = (drop_folder.settlement_rows(batch, market) for market in MARKETS)
        scanned_rows = materialize_scan(scratch, reduce(DataFrame.unionByName, scans))
        valid_rows = conform_to_schema(
            scanned_rows.filter("reason IS NULL"), TABLE_SCHEMAS["settlement_rows"]
        )
        valid_rows.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        file_stats = scanned_rows.groupBy(file_keys).agg(
            count("row_index").alias("sheet_rows"), F.max("reason").alias("reason")
        )
        ledger_entries = batch.join(file_stats, file_keys, "left").select(
            *file_keys,
            file_market().alias("market"),
            "size_bytes",
            col("reason").isNull().alias("readable"),
            coalesce("sheet_rows", lit(0)).alias("sheet_rows"),
            "reason",
        )
        record(workspace, "ingested_files", ledger_entries, file_keys)

    with scratch_space(workspace.spark) as run_scratch:
        pending_files = drop_folder.listing(run_scratch).filter(
            file_market().isNotNull()
        )
        record(workspace, "arrived_files", pending_files, file_keys)
        arrivals = read_parquet_stream(
            workspace.spark,
            get_ledger_path(workspace, "arrived_files"),
            pending_files.schema,
        )
        process_available_batches(
            workspace, "drop_folder_ingest", arrivals, process_batch
        )
        ledger = read_ledger(workspace, "ingested_files", _INGESTED_FILES_SCHEMA)
        destination = when(col("readable"), ARCHIVE_DIR).otherwise(QUARANTINE_DIR)
        drop_folder.move(
            pending_files.join(
                ledger.select(*file_keys, destination.alias("destination")), file_keys
            )
        )
    return ledger


def upsert_workbooks(
    table: CurveTable, drop_files: DataFrame, legs: DataFrame
) -> DataFrame:
    """Upsert a stream of workbooks into a curve table and return the table's contents."""

    def process_batch(batch: DataFrame, _: int, scratch: Workspace) -> None:
        scanned_rows = scan_settlement_workbooks(
            repartition_for_fan_out(batch, *SETTLEMENT_FILE), table.market
        )
        table.apply(CurveBatch.of_workbooks(scratch, scanned_rows, legs, table.market))

    process_available_batches(
        table.space, f"{table.market.name}_workbooks", drop_files, process_batch
    )
    return table.read()


def upsert_settlement_rows(
    table: CurveTable,
    settlement_rows: DataFrame,
    legs: DataFrame,
    source: ParquetCatalog | None = None,
) -> DataFrame:
    """Upsert a stream of settlement rows into a curve table and return the table's contents.

    Each file's rows must arrive in one batch, unless ``source`` is the catalog being streamed.
    """

    def process_batch(batch: DataFrame, _: int, scratch: Workspace) -> None:
        complete_rows = _read_complete_files(scratch, batch, source)
        partitioned_rows = complete_rows.repartition(
            estimate_partitions(complete_rows), *SETTLEMENT_FILE
        )
        table.apply(CurveBatch.of_rows(scratch, partitioned_rows, legs, table.market))

    process_available_batches(
        table.space,
        f"{table.market.name}_settlement_rows",
        settlement_rows,
        process_batch,
    )
    return table.read()


def track_latest_quotes(
    workspace: Workspace,
    settlement_rows: DataFrame,
    legs: DataFrame,
    source: ParquetCatalog | None = None,
) -> DataFrame:
    """Update and return the latest quote for each contract from a stream of settlement rows.

    Trade date takes precedence over arrival, so a late correction never replaces a newer day's quote.
    Each file's rows must arrive in one batch, unless ``source`` is the catalog being streamed.
    """
    quotes_table = KeyedTable(workspace, LATEST_QUOTES_SPEC)

    def process_batch(batch: DataFrame, _: int, scratch: Workspace) -> None:
        complete_rows = _read_complete_files(scratch, batch, source)
        priced_quotes = conform_to_schema(
            get_leg_quotes(complete_rows, legs).filter("price IS NOT NULL"),
            LATEST_QUOTES_SPEC.schema,
        )
        partitioned_quotes = priced_quotes.repartition(
            estimate_partitions(complete_rows), *CONTRACT
        )
        quotes_table.upsert(
            scratch.materialize(
                get_latest_rows(
                    partitioned_quotes, CONTRACT, LATEST_QUOTES_SPEC.version
                )
            )
        )

    process_available_batches(
        workspace, LATEST_QUOTES_SPEC.name, settlement_rows, process_batch
    )
    return quotes_table.read().drop("modified_at", "row_index")


def _read_complete_files(
    scratch: Workspace, batch: DataFrame, source: ParquetCatalog | None
) -> DataFrame:
    """Return all rows of every settlement file in the batch, since files are validated as a whole.

    A file that spans several batches is loaded in full with each one, which is idempotent. Such
    files are detected by row count. Only they are re-read from the source; the rest need no lookup.
    """
    if source is None:
        return batch
    file_keys = list(SETTLEMENT_FILE)
    batch_rows = batch.dropna(subset=file_keys)
    batch_counts = scratch.materialize(
        batch_rows.groupBy(file_keys).agg(count("*").alias("arrived_rows"))
    )
    bounds = batch_counts.select(
        unix_micros(F.min("modified_at")), unix_micros(F.max("modified_at"))
    )
    min_ts, max_ts = (
        timestamp_micros(lit(bound).cast(LONG)) for bound in bounds.first()
    )
    source_rows = source["settlement_rows"].filter(
        col("modified_at").between(min_ts, max_ts)
    )
    row_counts = (
        source_rows.groupBy(file_keys)
        .agg(count("*").alias("all_rows"))
        .join(batch_counts, file_keys)
    )
    partial_files = scratch.materialize(
        row_counts.filter("arrived_rows <> all_rows").select(file_keys)
    )
    if partial_files.isEmpty():
        return batch_rows
    reloaded_rows = source_rows.join(partial_files, file_keys, "left_semi")
    return reloaded_rows.unionByName(
        batch_rows.join(partial_files, file_keys, "left_anti").select(
            reloaded_rows.columns
        )
    )
