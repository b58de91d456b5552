"""Archive the files in the drop folders after a load and record each file's outcome."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wattledger.config import EXCHANGE_PREFIX, MARKETS
from wattledger.jobs.curve_load import CurveBatch
from wattledger.operators.quotes import SETTLEMENT_FILE, file_market
from wattledger.sinks.ledgers import record
from wattledger.sources.drop_folder import (
    ARCHIVE_DIR,
    INPUTS_DIR,
    QUARANTINE_DIR,
    DropFolder,
)
from wattledger.storage import Workspace, scratch_space


def archive_drop_folders(space: Workspace, legs: DataFrame) -> DataFrame:
    """Validate pending files as the load jobs do, move them, and return the outcome ledger.

    Run this after separate gas and power loads, with no new files arriving in between. If files
    arrive continuously, use ``run_curves_to_model``, which archives exactly the files it loaded.
    """
    folder = DropFolder(space)
    with scratch_space(space.spark) as scratch:
        listing = folder.listing(scratch)
        batches = [
            CurveBatch.of_workbooks(
                scratch, folder.settlement_rows(listing, market), legs, market
            )
            for market in MARKETS
        ]
        return archive_files(folder, scratch, listing, batches)


def archive_files(
    folder: DropFolder,
    scratch: Workspace,
    listing: DataFrame,
    batches: Sequence[CurveBatch],
) -> DataFrame:
    """Move the listed files according to their outcome and return the ledger of all runs.

    The ledger is written before any file is moved, so a restart after a partial run completes the
    remaining moves without losing entries.
    """
    outcomes = scratch.materialize(file_outcomes(listing, batches))
    ledger = record(
        folder.space, "file_outcomes", outcomes.drop("path"), SETTLEMENT_FILE
    )
    folder.move(outcomes)
    return ledger


def file_outcomes(listing: DataFrame, batches: Sequence[CurveBatch]) -> DataFrame:
    """Return the ``outcome``, ``curve_rows`` count and ``destination`` of each listed file.

    Exchange files for other markets are archived unread. Non-exchange files are left in place.
    """
    join_keys = list(SETTLEMENT_FILE)
    rejected = reduce(DataFrame.unionByName, (batch.rejected for batch in batches))
    curve_rows = reduce(
        DataFrame.unionByName, (batch.per_file.select(join_keys) for batch in batches)
    )
    is_rejected = col("reason").isNotNull()
    outcome = when(is_rejected, "rejected").when(file_market().isNotNull(), "loaded")
    destination = when(is_rejected, QUARANTINE_DIR).when(
        col("source_file").startswith(EXCHANGE_PREFIX), ARCHIVE_DIR
    )
    return (
        listing.join(rejected, join_keys, "left")
        .join(curve_rows.groupBy(join_keys).count(), join_keys, "left")
        .select(
            *join_keys,
            "path",
            outcome.otherwise("ignored").alias("outcome"),
            coalesce(when(~is_rejected, col("count")), lit(0)).alias("curve_rows"),
            destination.otherwise(INPUTS_DIR).alias("destination"),
            "reason",
        )
    )
