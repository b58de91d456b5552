"""Constants and conventions for the markets, workbooks and financial model."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

LOCAL_ZONE = "America/Chicago"

# On-peak hours in local time, Monday to Friday.
PEAK_HOURS = range(6, 22)

# Sheet names, headers and the grand total label in a plant's emailed workbook.
REVENUE_SHEET = "Imbalance chart"
GENERATION_SHEET = "Settlement Volumes Chart"
INTERVAL_HEADER = "FlowdayAndInterval (Year > Month > Day > Hour > Minute)"
REVENUE_HEADER = "Amount - Credit Positive"
GENERATION_HEADER = "ENT_Telemetered_Output"
TOTAL_LABEL = "(All)"

# File names and product names as published by the exchange.
EXCHANGE_PREFIX = "icecleared_"
OUTRIGHT_PRODUCT = "NG LD1 Futures"
BASIS_PRODUCT = "NG Basis LD1 for IF Futures"
PEAK_PRODUCT = "Peak Futures (1 MW)"
OFF_PEAK_PRODUCT = "Off-Peak Futures (1 MW)"
CAPACITY_PRODUCT = "Capacity Futures"
OFF_PEAK_SUFFIX = " Off-Peak"


class Leg(NamedTuple):
    """Maps an exchange hub and product to the price column ``leg`` of a curve table."""

    leg: str
    market: str
    leg_kind: str
    hub: str
    product: str


class PowerHub(NamedTuple):
    """A power hub's exchange name and its on-peak and off-peak price columns."""

    exchange_name: str
    on_peak: str
    off_peak: str

    @property
    def legs(self) -> tuple[Leg, Leg]:
        off_peak_hub = self.exchange_name + OFF_PEAK_SUFFIX
        return (
            Leg(self.on_peak, "power", "on_peak", self.exchange_name, PEAK_PRODUCT),
            Leg(self.off_peak, "power", "off_peak", off_peak_hub, OFF_PEAK_PRODUCT),
        )


# Traded hubs and their curve table columns, in schema order.
GAS_LEGS = (
    Leg("henry_hub", "gas", "outright", "Henry", OUTRIGHT_PRODUCT),
    Leg("tgp_z4_200l", "gas", "basis", "TGP-Z4 200L", BASIS_PRODUCT),
    Leg("eastern_gas_south", "gas", "basis", "Eastern Gas-South", BASIS_PRODUCT),
    Leg("iroquis_z2", "gas", "basis", "Iroquois-Z2", BASIS_PRODUCT),
    Leg("algonquin", "gas", "basis", "Algonquin", BASIS_PRODUCT),
    Leg("nwp_rockies", "gas", "basis", "NWP-Rockies", BASIS_PRODUCT),
)
POWER_HUBS = {
    "ad_hub": PowerHub("AD Hub DA", "ad_hub_on_peak", "ad_hub_off_peak"),
    "zone_g": PowerHub("NYISO G", "zone_g_on_peak", "zone_g_off_peak"),
    "zone_f": PowerHub("NYISO F", "zone_f_on_peak", "zone_f_off_peak"),
    "mass_hub": PowerHub("Nepool MH DA", "mass_hub_on_peak", "mass_hub_off_peak"),
    "houston_hub_rt": PowerHub(
        "ERCOT Houston 345KV Hub RT",
        "houston_hub_on_peak_rt",
        "houston_hub_off_peak_rt",
    ),
    "houston_hub_da": PowerHub(
        "ERCOT Houston 345KV Hub DA",
        "houston_hub_on_peak_da",
        "houston_hub_off_peak_da",
    ),
    "indiana_hub": PowerHub(
        "Indiana Hub DA", "indiana_hub_on_peak", "indiana_hub_off_peak"
    ),
}
POWER_LEGS = (
    *(leg for hub in POWER_HUBS.values() for leg in hub.legs),
    Leg(
        "hudson_valley_capacity",
        "power",
        "capacity",
        "NYISO Lower Hudson Valley",
        CAPACITY_PRODUCT,
    ),
)

# Maps each input curve of the financial model to its sheet column.
MODEL_COLUMNS = {
    "ad_hub_on_peak": "H",
    "ad_hub_off_peak": "P",
    "henry_hub": "X",
    "eastern_gas_south": "AF",
    "tgp_z4_200l": "AN",
}
MODEL_HEADER_ROWS = 3
MODEL_DATE_CELL = "D2"

# The hourly price location on which a traded power hub settles.
HOUSTON_LOCATION = "HB_HOUSTON"
HOUSTON_CURVES = POWER_HUBS["houston_hub_rt"]


@dataclass(frozen=True)
class Market:
    """Configuration for a market's settlement files and the wide curve table they populate.

    ``legs`` are the table's price columns. If ``expiring_leg`` is set, its last trading day is
    stored in an additional column.
    """

    name: str
    file_prefix: str
    legs: tuple[str, ...]
    expiring_leg: str | None = None

    @property
    def table(self) -> str:
        return f"{self.name}_store"

    @property
    def expiration_columns(self) -> tuple[str, ...]:
        return (f"{self.expiring_leg}_expiration",) if self.expiring_leg else ()


GAS = Market("gas", "icecleared_gas", tuple(leg.leg for leg in GAS_LEGS), "henry_hub")
POWER = Market("power", "icecleared_power", tuple(leg.leg for leg in POWER_LEGS))
MARKETS = (GAS, POWER)
BASIS_LEGS = tuple(leg.leg for leg in GAS_LEGS if leg.leg_kind == "basis")
