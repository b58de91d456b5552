"""Input tables in a data directory and the cleaned views shared by many queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.operators.curves import union_markets
from wattledger.operators.intervals import union_sheets, get_latest_intervals
from wattledger.operators.prices import get_latest_prices, parse_price_records
from wattledger.sources.drop_folder import DropFolder
from wattledger.sources.tables import ParquetCatalog, build_default_legs
from wattledger.storage import Workspace


class Inputs(ParquetCatalog):
    """A ``ParquetCatalog`` extended with derived views."""

    @property
    def legs(self) -> DataFrame:
        """The data directory's leg configuration, falling back to the built-in default."""
        configured_legs = self.get("curve_legs")
        return (
            build_default_legs(self.spark)
            if configured_legs is None
            else configured_legs
        )

    @property
    def prices(self) -> DataFrame:
        return get_latest_prices(parse_price_records(self["price_records"]))

    @property
    def revenue(self) -> DataFrame:
        return get_latest_intervals(self["revenue_rows"])

    @property
    def generation(self) -> DataFrame:
        return get_latest_intervals(self["generation_rows"])

    @property
    def sheet_rows(self) -> DataFrame:
        return union_sheets(self["revenue_rows"], self["generation_rows"])

    @property
    def curves(self) -> DataFrame:
        return union_markets(self["gas_store"], self["power_store"])

    @property
    def plant_backlog(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Inputs for a report backfill: revenue rows, generation rows, latest prices and plants."""
        return (
            self["revenue_rows"],
            self["generation_rows"],
            self.prices,
            self["plants"],
        )

    @property
    def settlement_backlog(self) -> tuple[DataFrame, DataFrame]:
        """Inputs for a curve backfill: settlement rows and legs."""
        return self["settlement_rows"], self.legs

    def with_drop_folders(self, purpose: str) -> Workspace:
        """Create a workspace containing a working copy of the drop folders."""
        workspace = Workspace.fresh(self.spark, purpose)
        DropFolder(workspace).deliver(self["drop_files"])
        return workspace
