"""Per-desk drop folders for incoming settlement files.

Files land in a workspace's ``inputs/desk_id=<n>/``, or optionally directly in ``inputs/`` if there
is only one desk. A large folder can be split into ``shard=<anything>/`` subfolders, which are
listed in parallel. Processed files are moved to ``already_scrubbed/`` or ``quarantine/``.

Most storage systems do not preserve modification times on copy, and corrections reuse file names.
This module therefore embeds the timestamp in the name, as in ``prices@1671224400000000.xlsx``, and
restores the original name and timestamp on read. If the result would exceed the file name length
limit, the name is replaced by a hash and the original is stored in ``ledgers/long_file_names``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    when,
)

from wattledger import files
from wattledger.config import Market
from wattledger.operators.quotes import SETTLEMENT_FILE, is_file_of
from wattledger.sinks.ledgers import (
    get_ledger_path,
    quarantine_invalid_rows,
    read_ledger,
    record,
)
from wattledger.sources.workbooks import scan_settlement_workbooks
from wattledger.storage import Workspace, exists

INPUTS_DIR = "inputs"
ARCHIVE_DIR = "already_scrubbed"
QUARANTINE_DIR = "quarantine"
DEFAULT_DESK_ID = 0

_EXTENSION_PATTERN = r"((?:\.[^.]*)?)"
_TIMESTAMPED_NAME_PATTERN = rf"(?s)\A(.*)@([-\d]\d{{15,17}}){_EXTENSION_PATTERN}\z"
_UNSAFE_FILENAME_CHARS = "%+/\\:\0"
_DROP_PATH_PATTERN = r"(?s)\A[^/]+/(?:desk_id=(-?\d+)/)?(?:shard=[^/]*/)?[^/]+\z"
_MAX_FILENAME_BYTES = 255
_LONG_NAMES = "long_file_names"


@dataclass(frozen=True)
class DropFolder:
    """Writes, lists, reads and moves files in a workspace's drop folders."""

    space: Workspace

    def deliver(self, files_df: DataFrame) -> None:
        """Write each file in a ``drop_files`` table to its desk's folder."""
        self._keep_long_names(files_df)
        files.save_files(
            self.space,
            files_df.withColumn("path", _build_timestamped_path(lit(INPUTS_DIR))),
        )

    def listing(self, scratch: Workspace, folder: str = INPUTS_DIR) -> DataFrame:
        """List the files currently in the input, archive or quarantine folder.

        Returns each file's desk, name, modification time, size and path. The listing is
        materialized in ``scratch`` so that all downstream steps see the same files. Entries outside
        the expected layout are left in place and recorded as ``misplaced_files``.
        """
        listing_df = scratch.materialize(files.list_files(self.space, folder, levels=3))
        raw_desk_id = regexp_extract("path", _DROP_PATH_PATTERN, 1)
        desk_id = when(raw_desk_id == "", DEFAULT_DESK_ID).otherwise(
            raw_desk_id.try_cast("long")
        )
        reason = when(
            isnull("size_bytes"), "nested too deep, or not a readable file"
        ).when(
            ~col("path").rlike(_DROP_PATH_PATTERN) | desk_id.isNull(),
            "not in the folder of a desk",
        )
        if not listing_df.filter(reason.isNotNull()).isEmpty():
            quarantine_invalid_rows(
                self.space,
                "misplaced_files",
                listing_df.withColumn("reason", reason),
                ["path"],
            )

        file_name = substring_index("path", "/", -1)
        mtime_micros = regexp_extract(file_name, _TIMESTAMPED_NAME_PATTERN, 2).try_cast(
            "long"
        )
        stored_name = when(
            mtime_micros.isNotNull(),
            regexp_replace(file_name, _TIMESTAMPED_NAME_PATTERN, "$1$3"),
        )
        valid_df = listing_df.filter(reason.isNull()).withColumn(
            "stored_name", stored_name
        )
        return self._with_full_names(valid_df).select(
            desk_id.alias("desk_id"),
            coalesce("full_name", try_url_decode("stored_name"), file_name).alias(
                "source_file"
            ),
            coalesce(timestamp_micros(mtime_micros), "written_at").alias("modified_at"),
            "size_bytes",
            "path",
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files as a ``drop_files`` table."""
        return files.with_file_bytes(self.space, listing_df).select(
            *SETTLEMENT_FILE, "file_bytes"
        )

    def settlement_rows(self, listing_df: DataFrame, market: Market) -> DataFrame:
        """Read raw rows from the listed workbooks for ``market``. Other files are not opened."""
        return scan_settlement_workbooks(
            self.read(listing_df.filter(is_file_of(market))), market
        )

    def move(self, listing_df: DataFrame) -> None:
        """Move listed files to the folder named in their ``destination`` column."""
        outgoing_df = listing_df.filter(col("destination") != INPUTS_DIR)
        self._keep_long_names(outgoing_df)
        moves_df = outgoing_df.withColumn(
            "new_path", _build_timestamped_path(col("destination"))
        )
        files.move_files(self.space, moves_df)

    def _keep_long_names(self, files_df: DataFrame) -> None:
        """Record the hash-to-name mapping for long names. Call before writing or moving files."""
        too_long_df = files_df.filter(
            octet_length(_build_timestamped_name()) > _MAX_FILENAME_BYTES
        )
        if not too_long_df.isEmpty():
            mapping_df = too_long_df.select(_build_hashed_name(), "source_file").toDF(
                "stored_name", "full_name"
            )
            record(self.space, _LONG_NAMES, mapping_df.distinct(), ["stored_name"])

    def _with_full_names(self, files_df: DataFrame) -> DataFrame:
        if not exists(self.space.spark, get_ledger_path(self.space, _LONG_NAMES)):
            return files_df.withColumn("full_name", lit(None))
        mapping_df = read_ledger(
            self.space, _LONG_NAMES, "stored_name string, full_name string"
        )
        return files_df.join(mapping_df, "stored_name", "left")


def _build_timestamped_path(folder: Column) -> Column:
    hashed_name = format_string(
        "%s@%016d", _build_hashed_name(), unix_micros("modified_at")
    )
    readable_name = _build_timestamped_name()
    file_name = when(
        octet_length(readable_name) > _MAX_FILENAME_BYTES, hashed_name
    ).otherwise(readable_name)
    return format_string("%s/desk_id=%d/%s", folder, "desk_id", file_name)


def _build_hashed_name() -> Column:
    """Hash the file name, adding a ``%%`` prefix so it cannot collide with an escaped name."""
    return concat(lit("%%"), sha2("source_file", 256))


def _build_timestamped_name() -> Column:
    file_name = col("source_file")
    for character in _UNSAFE_FILENAME_CHARS:
        file_name = replace(file_name, lit(character), lit(f"%{ord(character):02X}"))
    file_name = regexp_replace(file_name, r"\A\.", "%2E")
    stem_extension_pattern = rf"(?s)\A(.*?){_EXTENSION_PATTERN}\z"
    return format_string(
        "%s@%016d%s",
        regexp_extract(file_name, stem_extension_pattern, 1),
        unix_micros("modified_at"),
        regexp_extract(file_name, stem_extension_pattern, 2),
    )
