"""Run a batch or streaming job on a workspace, or a predefined query on a data directory."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from wattledger.config import GAS, MARKETS, POWER, Market
from wattledger.jobs import curve_load, daily_report, database_sync, model_refresh
from wattledger.jobs.curves_to_model import run_curves_to_model
from wattledger.jobs.plant_reports import run_mail_to_report
from wattledger.operators.curves import union_markets
from wattledger.plans.catalog import QUERIES
from wattledger.plans.inputs import Inputs
from wattledger.session import build_session
from wattledger.sinks.keyed_table import KeyedTable
from wattledger.sinks.ledgers import list_quarantine_kinds, read_quarantine
from wattledger.sources import price_feed
from wattledger.sources.database import Database
from wattledger.sources.tables import get_model_columns
from wattledger.storage import Workspace
from wattledger.streaming import plants as plant_streams
from wattledger.streaming import prices as price_streams
from wattledger.streaming import settlements as settlement_streams

_MARKETS = {market.name: market for market in MARKETS}

# Maps a parameter's type annotation to the argparse settings used to parse its option.
_OPTION_TYPES = {
    "bool": {"action": "store_true"},
    "Decimal": {"type": Decimal},
    "dt.date": {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "dt.datetime": {"type": dt.datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MMZ"},
    "Market": {"type": _MARKETS.get, "choices": MARKETS, "metavar": "|".join(_MARKETS)},
}


class Jobs:
    """Jobs for a workspace. Each public method is a CLI command, and its parameters are options.

    Tables that do not exist in the workspace yet are seeded from the stored tables in ``data``.
    """

    def __init__(self, space: Workspace, data: Inputs) -> None:
        self._space, self._data = space, data

    def daily_report(
        self, fetch_prices: bool = False, to_database: bool = False
    ) -> None:
        """Load each plant's latest emailed workbook and optionally write its rows to the database."""
        daily_report.report_from_mail(self._space, *self._mail_inputs(fetch_prices))
        if to_database:
            batch_df = KeyedTable(self._space, daily_report.REPORT_TABLE).staged()
            database_sync.store_report(Database.from_conf(self._space), batch_df)

    def mail_to_report(self, fetch_prices: bool = False) -> None:
        """Load each plant's latest emailed workbook, then regenerate its spreadsheet report."""
        run_mail_to_report(self._space, *self._mail_inputs(fetch_prices))

    def backfill_report(self) -> None:
        """Backfill the daily report from historical revenue and generation rows."""
        seed_df = self._seed("daily_store")
        daily_report.backfill_report(self._space, *self._data.plant_backlog, seed_df)

    def curves_to_model(self, trade_date: dt.date) -> None:
        """Load and archive pending settlement workbooks, then refresh the models."""
        seed_dfs = self._seed(GAS.table), self._seed(POWER.table)
        run_curves_to_model(self._space, self._data.legs, trade_date, *seed_dfs)

    def load_curves(self, market: Market) -> None:
        """Load one market's pending workbooks and leave them in the drop folders."""
        curve_load.load_waiting_workbooks(self._curves(market), self._data.legs)

    def backfill_curves(self, market: Market) -> None:
        """Backfill one market's curves from historical settlement rows."""
        curve_load.backfill_curves(self._curves(market), *self._data.settlement_backlog)

    def stage_csv(self, market: Market) -> None:
        """Load manually edited curve CSV files from the drop folders into a staging table."""
        curve_load.stage_curve_csv(self._space, market)

    def upsert_csv(self, market: Market) -> None:
        """Upsert manually edited curve CSV files and export the table for further editing."""
        curve_load.upsert_curve_csv(self._curves(market))

    def curves_to_database(self) -> None:
        """Upsert pending gas and power workbooks into the configured database."""
        seed_dfs = {market: self._curves(market).read() for market in MARKETS}
        database = Database.from_conf(self._space)
        database_sync.upsert_waiting_workbooks(
            self._space, database, self._data.legs, seed_dfs
        )

    def refresh_model(self, trade_date: dt.date, from_database: bool = False) -> None:
        """Publish one trade date's curves to the models, from the workspace or the database."""
        if from_database:
            curves_df = database_sync.read_curves(Database.from_conf(self._space))
        else:
            curves_df = union_markets(
                self._curves(GAS).read(), self._curves(POWER).read()
            )
        model_refresh.refresh_model(
            self._space, curves_df, trade_date, get_model_columns(self._data.legs)
        )

    def export_model(self) -> None:
        """Export the published model inputs as CSV in the model's sheet layout."""
        model_refresh.export_sheets(self._space, get_model_columns(self._data.legs))

    def sync_database(self) -> None:
        """Copy the full report and both curve tables to the database for initial load or repair."""
        database = Database.from_conf(self._space)
        report_table = KeyedTable(
            self._space, daily_report.REPORT_TABLE, self._seed("daily_store")
        )
        database_sync.store_report(database, report_table.read())
        for market in MARKETS:
            database_sync.store_curves(database, market, self._curves(market).read())

    def stream_drop_folders(self) -> None:
        """Ingest new workbooks into the settlement_rows table and archive them."""
        settlement_streams.ingest_drop_folders(self._space)

    def stream_curves(self, market: Market) -> None:
        """Upsert new files from settlement_rows into one market's curve table."""
        data = self._data
        settlements_df = self._data.stream("settlement_rows")
        settlement_streams.upsert_settlement_rows(
            self._curves(market), settlements_df, data.legs, data
        )

    def stream_quotes(self) -> None:
        """Incrementally update the latest quotes table from settlement_rows."""
        settlements_df = self._data.stream("settlement_rows")
        settlement_streams.track_latest_quotes(
            self._space, settlements_df, self._data.legs, self._data
        )

    def stream_reports(self) -> None:
        """Upsert every new message from mail_messages into the daily report."""
        data = self._data
        seed_df = self._seed("daily_store")
        plant_streams.upsert_mailed_reports(
            self._space,
            data.stream("mail_messages"),
            data["price_responses"],
            data["plants"],
            seed_df,
        )

    def stream_revenue(self) -> None:
        """Incrementally update monthly revenue from revenue_rows."""
        plant_streams.track_monthly_revenue(
            self._space, self._data.stream("revenue_rows")
        )

    def stream_basis(self) -> None:
        """Incrementally update the hourly basis from price_records."""
        records_df = self._data.stream("price_records")
        price_streams.track_hourly_basis(self._space, records_df, self._data["plants"])

    def stream_price_ranges(self) -> None:
        """Incrementally update daily price ranges from price_responses."""
        price_streams.track_daily_ranges(
            self._space, self._data.stream("price_responses")
        )

    def stream_alerts(self, threshold: Decimal = price_streams.SPIKE_THRESHOLD) -> None:
        """Incrementally update price spike alerts from price_records."""
        price_streams.track_spike_alerts(
            self._space, self._data.stream("price_records"), threshold
        )

    def _mail_inputs(self, fetch_prices: bool) -> tuple[DataFrame | None, ...]:
        """Return the messages, price responses (stored or freshly fetched), plants and seed table."""
        plants_df = self._data["plants"]
        if fetch_prices:
            feed_config = price_feed.PriceFeedConfig.from_conf(self._space.spark)
            responses_df = price_feed.fetch_responses(
                price_feed.get_fleet_locations(plants_df), feed_config
            )
        else:
            responses_df = self._data["price_responses"]
        return (
            self._data["mail_messages"],
            responses_df,
            plants_df,
            self._seed("daily_store"),
        )

    def _curves(self, market: Market) -> curve_load.CurveTable:
        return curve_load.CurveTable(self._space, market, self._seed(market.table))

    def _seed(self, table_name: str) -> DataFrame | None:
        is_workspace_table = self._data.path(table_name) == self._space.table_path(
            table_name
        )
        return None if is_workspace_table else self._data.get(table_name)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)

    jobs = {name: job for name, job in vars(Jobs).items() if not name.startswith("_")}
    for command in _add_commands(
        subparsers.add_parser("run", help="change a workspace"), jobs
    ):
        command.add_argument(
            "--workspace", required=True, help="the folder that the job keeps"
        )
        command.add_argument(
            "--data", help="the input tables (default: WORKSPACE/tables)"
        )

    for command in _add_commands(
        subparsers.add_parser("query", help="compute a result"), QUERIES
    ):
        command.add_argument(
            "--data", required=True, help="the folder of NAME.parquet tables"
        )
        command.add_argument(
            "--output", help="a new folder for the result (default: show it)"
        )
        command.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_option_parameters(args.call)
    }
    spark = build_session()
    if args.kind == "run":
        space = Workspace.at(spark, args.workspace)
        data_dir = Workspace.at(spark, args.data or space.path("tables")).root
        args.call(Jobs(space, Inputs(spark, data_dir)), **options)
        _print_quarantine_summary(space)
    elif args.output:
        result_df = args.call(spark, args.data, **options)
        result_df.write.options(header=True, escape='"').save(args.output, args.format)
    else:
        args.call(spark, args.data, **options).show(truncate=False)


def _print_quarantine_summary(space: Workspace) -> None:
    """Print quarantine counts with a sample reason, since invalid input does not fail a job."""
    for kind in list_quarantine_kinds(space):
        count, reason = (
            read_quarantine(space, kind).selectExpr("count(*)", "min(reason)").first()
        )
        if count:
            print(f"{kind} set aside so far: {count}, such as: {reason}")


def _add_commands(
    parent: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    subparsers = parent.add_subparsers(metavar="NAME", required=True)
    for name, function in functions.items():
        command = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(call=function)
        for parameter in _get_option_parameters(function):
            command.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTION_TYPES[parameter.annotation],
            )
    return list(subparsers.choices.values())


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation in _OPTION_TYPES
    ]
