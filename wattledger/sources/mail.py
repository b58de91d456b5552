"""Ingest the workbooks that plants send as email attachments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract,
    sha2,
    try_element_at,
    when,
    xxhash64,
)

from wattledger import files
from wattledger.operators.latest import get_latest_rows
from wattledger.storage import Workspace

MAIL_FOLDER_KEY = ("mailbox", "folder")

# Messages are ordered by received time, with the message ID as a tiebreaker.
MESSAGE_ORDER = ("received_at", "message_id")

_NUM_SUBFOLDERS = 1024
_IDS_PER_BROADCAST = 4_000_000


def get_latest_attachments(
    messages: DataFrame, plants: DataFrame | None = None
) -> DataFrame:
    """Return the first attachment of the latest message in each mail folder.

    If ``plants`` is given, only their folders are included. There is no fallback to older messages.

    The latest messages are selected from metadata alone. Their IDs are then broadcast to the scan
    in as many batches as needed, so attachments are never sorted or shuffled.
    """
    latest_df = get_latest_rows(
        messages.select(*MAIL_FOLDER_KEY, *MESSAGE_ORDER),
        MAIL_FOLDER_KEY,
        MESSAGE_ORDER,
    )
    latest_ids_df = (
        latest_df if plants is None else filter_plant_messages(latest_df, plants)
    ).select("message_id")
    num_batches = latest_ids_df.count() // _IDS_PER_BROADCAST + 1
    batch_id = pmod(xxhash64("message_id"), lit(num_batches))
    batch_dfs = (
        messages.join(
            broadcast(latest_ids_df.filter(batch_id == i)), "message_id", "left_semi"
        )
        for i in range(num_batches)
    )
    return extract_first_attachments(reduce(DataFrame.union, batch_dfs))


def filter_plant_messages(messages: DataFrame, plants: DataFrame) -> DataFrame:
    """Keep only the messages whose mail folder belongs to a plant."""
    return messages.join(
        plants.select(*MAIL_FOLDER_KEY), list(MAIL_FOLDER_KEY), "left_semi"
    )


def extract_first_attachments(messages: DataFrame) -> DataFrame:
    """Return each message's first attachment regardless of file type, or nulls if it has none."""
    first_attachment = try_element_at("attachments", lit(1))
    return messages.select(
        *MAIL_FOLDER_KEY,
        "message_id",
        "received_at",
        first_attachment["file_name"].alias("file_name"),
        first_attachment["file_bytes"].alias("file_bytes"),
    )


def save_attachments(workspace: Workspace, attachments: DataFrame) -> DataFrame:
    """Save attachments unchanged and return a listing with ``size_bytes``, ``sha256`` and ``path``.

    These columns are null when there is nothing to save. Senders reuse file names, so each file is
    named after its message ID and keeps only its original extension.
    """
    path = format_string(
        "attachments/%03x/message_%d%s",
        pmod("message_id", lit(_NUM_SUBFOLDERS)),
        "message_id",
        regexp_extract(coalesce("file_name", lit("")), r"\.[A-Za-z0-9]{1,8}\z", 0),
    )
    metadata_columns = {
        "size_bytes": length("file_bytes").cast("long"),
        "sha256": sha2("file_bytes", 256),
        "path": when(col("file_bytes").isNotNull(), path),
    }
    return files.save_and_list(workspace, attachments.withColumns(metadata_columns))
