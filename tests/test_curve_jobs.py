"""End-to-end tests for loading, archiving and the curve job. The corrupt files are synthetic."""

import pytest

from tests.support.compare import values
from tests.support.faults import SimulatedCrash
from tests.support.rows import (
    day,
    make_drop_file,
    to_local_path,
    make_quote,
    make_settlement_rows,
    table,
)
from tests.support.workbooks import make_settlement_workbook
from wattledger import files
from wattledger.config import Market
from wattledger.jobs.archive import archive_drop_folders
from wattledger.jobs.curves_to_model import run_curves_to_model
from wattledger.sinks import model_store
from wattledger.sinks.ledgers import read_quarantine
from wattledger.sources.drop_folder import (
    ARCHIVE_DIR,
    INPUTS_DIR,
    QUARANTINE_DIR,
    DropFolder,
)
from wattledger.sources.tables import build_default_legs

TRADED = "12/16/2022"
JANUARY = "1/1/2023"
EXPIRY = "12/28/2022"

INITIAL_GAS_QUOTES = [
    make_quote("henry_hub", TRADED, JANUARY, 6, EXPIRY),
    make_quote("tgp_z4_200l", None, JANUARY, -1),
]
CORRECTED_GAS_QUOTES = [make_quote("henry_hub", "2022-12-16", "01/01/2023", 7, EXPIRY)]
POWER_QUOTES = [
    make_quote("ad_hub_on_peak", TRADED, strip, 90)
    for strip in ("12/1/2022", "2/1/2023")
]

# (file name, arrival hour, content, expected destination)
INPUT_FILES = [
    (
        "icecleared_gas_b.xlsx",
        20,
        make_settlement_workbook(INITIAL_GAS_QUOTES),
        ARCHIVE_DIR,
    ),
    (
        "icecleared_gas_a.xlsx",
        21,
        make_settlement_workbook(CORRECTED_GAS_QUOTES),
        ARCHIVE_DIR,
    ),
    (
        "icecleared_gas_c.xlsx",
        22,
        make_settlement_workbook(INITIAL_GAS_QUOTES * 2),
        QUARANTINE_DIR,
    ),
    (
        "icecleared_power_a.xlsx",
        20,
        make_settlement_workbook(POWER_QUOTES),
        ARCHIVE_DIR,
    ),
    ("icecleared_power_b.xlsx", 21, b"", QUARANTINE_DIR),
    ("icecleared_oil.xlsx", 20, b"unread", ARCHIVE_DIR),
    ("notes.txt", 20, b"unread", INPUTS_DIR),
]
EXPECTED_DESTINATIONS = sorted(
    (name, destination, content) for name, _, content, destination in INPUT_FILES
)
EXPECTED_CELLS = [("AF4", None), ("AN4", None), ("H4", 90), ("P4", None), ("X4", 7)]


@pytest.fixture
def folder(spark, space):
    rows = [
        make_drop_file(name, f"2022-12-16 {hour}:00", content)
        for name, hour, content, _ in INPUT_FILES
    ]
    DropFolder(space).deliver(table(spark, "drop_files", rows))
    return DropFolder(space)


@pytest.fixture
def run(spark, space, folder):
    legs_df = build_default_legs(spark)
    return lambda: values(
        run_curves_to_model(space, legs_df, day("2022-12-16")), "cell", "price"
    )


def places(folder):
    return sorted(
        (name, directory, content)
        for directory in (INPUTS_DIR, ARCHIVE_DIR, QUARANTINE_DIR)
        for _, name, _, content in values(
            folder.read(folder.listing(folder.space, directory))
        )
    )


def crash_after_move(file_name, job):
    original_move_files = files.move_files

    def move_and_crash(space, moves_df):
        for _ in range(2):
            original_move_files(
                space, moves_df.filter(moves_df.source_file == file_name)
            )
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_files", move_and_crash)
        job()


def test_job_loads_archives_and_publishes_idempotently(space, folder, run):
    assert run() == EXPECTED_CELLS
    assert run() == EXPECTED_CELLS
    assert places(folder) == EXPECTED_DESTINATIONS
    assert values(read_quarantine(space, "gas_files"), "reason") == [
        ("repeated contract",)
    ]
    assert values(read_quarantine(space, "power_files"), "reason") == [
        ("missing or empty file",)
    ]
    assert values(model_store.read_snapshots(space), "label") == [
        ("12_16_2022",)
    ] * len(EXPECTED_CELLS)


def test_restart_preserves_already_archived_correction(folder, run):
    crash_after_move("icecleared_gas_a.xlsx", run)
    assert run() == EXPECTED_CELLS
    assert places(folder) == EXPECTED_DESTINATIONS


def test_archive_reports_every_file_after_restart(spark, space, folder):
    def run_archive():
        return archive_drop_folders(space, build_default_legs(spark))

    crash_after_move("icecleared_gas_c.xlsx", run_archive)
    assert values(run_archive(), "source_file", "destination") == [
        entry[:2] for entry in EXPECTED_DESTINATIONS
    ]
    assert places(folder) == EXPECTED_DESTINATIONS


def test_files_with_long_names_are_loaded_archived_and_reported(spark, space):
    gas_name = "icecleared_gas".ljust(255, "x")
    power_name = "icecleared_power" + "ñ/\0" * 328
    ignored_name = "notes".ljust(242, "_")
    folder = DropFolder(space)
    contents = {
        power_name: make_settlement_workbook(POWER_QUOTES),
        ignored_name: b"unread",
    }
    rows = [
        make_drop_file(name, "2022-12-16", content)
        for name, content in contents.items()
    ]
    folder.deliver(table(spark, "drop_files", rows))
    to_local_path(space.path(INPUTS_DIR, "desk_id=1", gas_name)).write_bytes(
        make_settlement_workbook(CORRECTED_GAS_QUOTES)
    )

    def run():
        return run_curves_to_model(space, build_default_legs(spark), day("2022-12-16"))

    crash_after_move(gas_name, run)
    assert values(run(), "cell", "price") == EXPECTED_CELLS
    expected = [
        (gas_name, ARCHIVE_DIR),
        (power_name, ARCHIVE_DIR),
        (ignored_name, INPUTS_DIR),
    ]
    assert [entry[:2] for entry in places(folder)] == expected
    outcomes_df = spark.read.parquet(space.path("ledgers", "file_outcomes"))
    assert values(outcomes_df, "source_file", "destination") == expected
