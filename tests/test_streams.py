"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import os
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import plain_readers as plain
from tests.support.compare import (
    assert_tables_equal,
    connect,
    fetch_arrow_table,
    values,
)
from tests.support.faults import stopping
from tests.support.rows import (
    make_price_response,
    day,
    make_drop_file,
    append_stream_file,
    plant,
    make_price_record,
    make_quote,
    table,
    utc,
)
from tests.support.workbooks import make_settlement_workbook
from wattledger.plans import plants_sql, prices_sql, settlements_sql
from wattledger.plans.inputs import Inputs
from wattledger.sinks.keyed_table import KeyedTable
from wattledger.sinks.ledgers import read_quarantine
from wattledger.sources.drop_folder import ARCHIVE_DIR, QUARANTINE_DIR, DropFolder
from wattledger.sources.tables import ParquetCatalog
from wattledger.streaming import plants, prices, settlements


class StreamFeeder:
    """Streams a table from the edge-case dataset in three out-of-order batches, injecting a failure."""

    def __init__(self, data, folder):
        self.data, self.folder = data, folder

    def feed(self, table_name, job, together=None, stop_after_write=1):
        """Run ``job`` after each batch. Rows with equal values in column ``together`` share a batch."""
        source_table = pq.read_table(self.data.path(table_name))
        keys = (
            source_table[together].to_pylist() if together else range(len(source_table))
        )
        row_buckets = [zlib.crc32(str(key).encode()) % 3 for key in keys]
        batches = [
            source_table.filter(pa.array([bucket == i for bucket in row_buckets]))
            for i in range(3)
        ]

        def run():
            return job(
                ParquetCatalog(self.data.spark, str(self.folder)).stream(
                    table_name, files_per_batch=1
                )
            )

        append_stream_file(self.folder, table_name, batches[0])
        run()
        append_stream_file(self.folder, table_name, batches[1])
        with stopping(KeyedTable, "rewrite", call=stop_after_write, after=True):
            run()
        os.utime(
            append_stream_file(self.folder, table_name, batches[2]),
            (0, utc("2001-01-01").timestamp()),
        )
        return run()


@pytest.fixture
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def arrivals(data, tmp_path):
    return StreamFeeder(data, tmp_path)


@pytest.fixture
def duck(awkward_dir):
    with connect(awkward_dir) as connection:
        yield connection


def test_latest_quotes(space, data, arrivals, duck):
    def run_job(settlements_df):
        return settlements.track_latest_quotes(space, settlements_df, data.legs)

    result_df = arrivals.feed("settlement_rows", run_job, together="source_file")
    assert_tables_equal(
        result_df, fetch_arrow_table(duck, settlements_sql.LATEST_QUOTES)
    )


def test_mailed_reports(space, data, arrivals, duck):
    def run_job(messages_df):
        static_dfs = data["price_responses"], data["plants"], data["daily_store"]
        return plants.upsert_mailed_reports(space, messages_df, *static_dfs)

    plain.use_mail_as_backlog(duck, newest_only=False)
    assert_tables_equal(
        arrivals.feed("mail_messages", run_job),
        fetch_arrow_table(duck, plants_sql.DAILY_REPORT_BACKFILL),
    )


def test_monthly_revenue_with_files_split_across_batches(space, arrivals, duck):
    result_df = arrivals.feed(
        "revenue_rows", lambda df: plants.track_monthly_revenue(space, df)
    )
    assert_tables_equal(result_df, fetch_arrow_table(duck, plants_sql.MONTHLY_REVENUE))


def test_hourly_basis(space, data, arrivals, duck):
    def run_job(records_df):
        return prices.track_hourly_basis(space, records_df, data["plants"])

    assert_tables_equal(
        arrivals.feed("price_records", run_job),
        fetch_arrow_table(duck, prices_sql.PAIRED_HOURLY_PRICES),
    )


@pytest.mark.parametrize("write", [1, 2])
def test_daily_ranges(space, arrivals, duck, write):
    def run_job(responses_df):
        return prices.track_daily_ranges(space, responses_df)

    result_df = arrivals.feed("price_responses", run_job, stop_after_write=write)
    assert_tables_equal(
        result_df, fetch_arrow_table(duck, prices_sql.DAILY_PRICE_RANGE)
    )
    assert read_quarantine(space, "price_responses").count() == 7


def test_spike_alerts(space, arrivals, duck):
    result_df = arrivals.feed(
        "price_records", lambda df: prices.track_spike_alerts(space, df)
    )
    assert_tables_equal(
        result_df, fetch_arrow_table(duck, prices_sql.PRICE_SPIKE_ALERTS)
    )


@pytest.fixture
def arriving(spark, tmp_path):
    def append_and_stream(table_name, *rows):
        append_stream_file(tmp_path, table_name, rows)
        return ParquetCatalog(spark, str(tmp_path)).stream(table_name)

    return append_and_stream


def test_late_spike_merges_alerts_and_revision_does_not_retract_them(space, arriving):
    def update_alerts(*hourly_prices):
        records = [
            make_price_record("HUB", f"2023-01-02 0{hour}:00", lmp)
            for hour, lmp in hourly_prices
        ]
        result_df = prices.track_spike_alerts(
            space, arriving("price_records", *records)
        )
        return values(result_df, "spike_hours", "max_lmp")

    assert update_alerts((1, 149)) == []
    assert update_alerts((1, 150), (4, 400)) == [(1, 150), (1, 400)]
    assert update_alerts((2, 200), (4, 160)) == [(3, 400)]


def test_revised_price_date_removes_stale_daily_range(space, arriving):
    def update_ranges(response_id, lmp, date):
        record = make_price_record(
            "HUB", "2023-01-02 12:00", lmp, f"2023-02-0{response_id}", date
        )
        responses_df = arriving(
            "price_responses", make_price_response(response_id, record)
        )
        result_df = prices.track_daily_ranges(space, responses_df)
        return values(result_df, "price_date", "lmp_max")

    assert update_ranges(1, 900, "2020-05-05") == [(day("2020-05-05"), 900)]
    assert update_ranges(2, 30, "2023-01-02") == [(day("2023-01-02"), 30)]
    assert update_ranges(3, 1, "unreadable") == [(day("2023-01-02"), 30)]


def test_revised_hub_price_updates_basis_for_all_plants(spark, space, arriving):
    plants_df = table(spark, "plants", [plant(1), plant(2), plant(3, node_code="FAR")])

    def update_basis(*prices_at_noon):
        records = [
            make_price_record(location, "2023-01-02 12:00", lmp)
            for location, lmp in prices_at_noon
        ]
        result_df = prices.track_hourly_basis(
            space, arriving("price_records", *records), plants_df
        )
        return values(result_df, "plant_id", "basis")

    assert update_basis(("NODE", 25), ("FAR", 40)) == []
    assert update_basis(("HUB", 20)) == [(1, 5), (2, 5), (3, 20)]
    assert update_basis(("HUB", 30)) == [(1, -5), (2, -5), (3, 10)]


def test_ingest_reads_each_file_once_and_archives_only_after_commit(spark, space):
    folder = DropFolder(space)

    def deliver(file_name, modified_at, num_quotes):
        rows = [make_quote("henry_hub", "1/2/2023", "2/1/2023", 4)] * num_quotes
        content = make_settlement_workbook(rows) if num_quotes else b""
        folder.deliver(
            table(
                spark, "drop_files", [make_drop_file(file_name, modified_at, content)]
            )
        )

    def ingest():
        return values(settlements.ingest_drop_folders(space), "sheet_rows", "readable")

    deliver("notes.txt", "2023-01-02", 1)
    assert ingest() == []
    deliver("icecleared_gas.xlsx", "2023-01-02", 1)
    deliver("icecleared_power.xlsx", "2023-01-02", 0)
    with stopping(settlements, "record", call=2, after=True):
        ingest()
    assert folder.listing(space).count() == 3
    deliver("icecleared_gas.xlsx", "2023-01-03", 2)
    for _ in range(2):
        assert ingest() == [(0, False), (1, True), (2, True)]
    assert ParquetCatalog(spark, space.path("tables"))["settlement_rows"].count() == 3
    assert values(folder.listing(space), "source_file") == [("notes.txt",)]
    assert [
        folder.listing(space, directory).count()
        for directory in (ARCHIVE_DIR, QUARANTINE_DIR)
    ] == [2, 1]
