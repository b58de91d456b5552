"""DuckDB SQL equivalents of the settlement queries."""

from wattledger.config import GAS, POWER, Market
from wattledger.plans.inputs_sql import DATED_ROWS, LEG_QUOTES, parse_date_sql


def new_curve_rows_sql(market: Market) -> str:
    """Build the CTEs for incoming curve rows by full outer joining one subquery per leg."""
    join_key = "source_file, modified_at, desk_id, trade_date, strip"
    subqueries = []
    for leg in market.legs:
        expiration = (
            f", expiration AS {leg}_expiration" if leg == market.expiring_leg else ""
        )
        subqueries.append(
            f"(SELECT {join_key}, price AS {leg}{expiration} FROM sound WHERE leg = '{leg}')"
        )
    joins = "".join(
        f"\n    FULL JOIN {subquery} USING ({join_key})" for subquery in subqueries[1:]
    )
    return f"""{DATED_ROWS},
kept AS (
    SELECT *, {parse_date_sql("expiration_text")} AS expiration,
        count(*) OVER (PARTITION BY source_file, leg, trade_date, strip) AS repeats
    FROM dated_rows JOIN curve_legs USING (hub, product)
    WHERE market = '{market.name}' AND starts_with(source_file, '{market.file_prefix}')),
sound AS MATERIALIZED (
    SELECT * FROM kept WHERE source_file NOT IN (
        SELECT source_file FROM kept
        WHERE trade_date IS NULL OR strip IS NULL OR repeats > 1
            OR (leg = 'henry_hub' AND expiration_text IS NOT NULL AND expiration IS NULL))),
wide AS (SELECT * FROM {subqueries[0]}{joins}),
traced AS (
    SELECT desk_id, trade_date, strip, {", ".join(market.legs + market.expiration_columns)},
        strftime(trade_date, '%-m/%-d/%Y') || '-' || strftime(strip, '%-m/%-d/%Y') AS primary_key,
        source_file
    FROM wide
    QUALIFY row_number() OVER (
        PARTITION BY desk_id, trade_date, strip ORDER BY modified_at DESC, source_file DESC) = 1),
batch AS (SELECT * EXCLUDE (source_file) FROM traced)"""


GAS_CURVES = f"WITH {new_curve_rows_sql(GAS)} SELECT * FROM traced"

POWER_CURVES = f"WITH {new_curve_rows_sql(POWER)} SELECT * FROM traced"

GAS_CURVE_BACKFILL = f"""
WITH {new_curve_rows_sql(GAS)}
SELECT * FROM batch
UNION ALL SELECT * FROM gas_store ANTI JOIN batch USING (desk_id, trade_date, strip)"""

POWER_CURVE_BACKFILL = f"""
WITH {new_curve_rows_sql(POWER)}
SELECT * FROM batch
UNION ALL SELECT * FROM power_store ANTI JOIN batch USING (desk_id, trade_date, strip)"""

GAS_UPSERT_PREVIEW = f"""
WITH {new_curve_rows_sql(GAS)},
compared AS (
    SELECT desk_id, trade_date, s.primary_key IS NOT NULL AS is_stored,
        {" OR ".join(f"b.{c} IS DISTINCT FROM s.{c}" for c in GAS.legs + GAS.expiration_columns)}
            AS differs,
        {" + ".join(f"if(s.{leg} IS NOT NULL AND b.{leg} IS NULL, 1, 0)" for leg in GAS.legs)}
            AS erased
    FROM batch b LEFT JOIN gas_store s USING (desk_id, trade_date, strip)),
sizes AS (SELECT desk_id, trade_date, count(*) AS stored_rows FROM gas_store GROUP BY ALL)
SELECT desk_id, trade_date, count(*) FILTER (NOT is_stored) AS inserted,
    count(*) FILTER (is_stored AND differs) AS updated,
    count(*) FILTER (is_stored AND NOT differs) AS unchanged,
    coalesce(stored_rows, 0) - updated - unchanged AS untouched,
    CAST(sum(erased) AS BIGINT) AS erased_prices
FROM compared LEFT JOIN sizes USING (desk_id, trade_date)
GROUP BY desk_id, trade_date, stored_rows"""

LATEST_QUOTES = f"""
WITH {LEG_QUOTES}
SELECT desk_id, leg, strip, trade_date, price, source_file FROM leg_quotes WHERE price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY desk_id, leg, strip
    ORDER BY trade_date DESC, modified_at DESC, source_file DESC, row_index DESC) = 1"""

PEAK_OFFPEAK_PAIRS = f"""
WITH {DATED_ROWS},
latest AS (
    SELECT * FROM dated_rows WHERE trade_date IS NOT NULL AND strip IS NOT NULL AND hub IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY desk_id, hub, product, trade_date, strip
        ORDER BY modified_at DESC, source_file DESC, row_index DESC) = 1),
peak AS (
    SELECT desk_id, hub AS base_hub, trade_date, strip, price AS on_peak
    FROM latest WHERE product = 'Peak Futures (1 MW)'),
rest AS (
    SELECT desk_id, regexp_replace(hub, ' Off-Peak$', '') AS base_hub, trade_date, strip,
        price AS off_peak
    FROM latest WHERE product = 'Off-Peak Futures (1 MW)' AND ends_with(hub, ' Off-Peak'))
SELECT *, on_peak - off_peak AS peak_premium
FROM peak FULL JOIN rest USING (desk_id, base_hub, trade_date, strip)"""

STAGING_KEY_CHECK = f"""
WITH {DATED_ROWS}
SELECT source_file, min(row_index) AS first_row, desk_id, leg, trade_date, strip,
    if(trade_date IS NULL OR strip IS NULL, 'missing_key', 'repeated_key') AS problem,
    count(*) AS row_count
FROM dated_rows JOIN curve_legs USING (hub, product)
WHERE starts_with(source_file, 'icecleared_' || market)
GROUP BY source_file, desk_id, leg, trade_date, strip
HAVING problem = 'missing_key' OR row_count > 1"""

FILLED_TRADE_DATES = f"""
WITH {DATED_ROWS}
SELECT source_file, desk_id, trade_date, count(*) AS blank_rows, min(row_index) AS first_row
FROM dated_rows WHERE trade_date_text IS NULL GROUP BY ALL"""

UNMAPPED_PRODUCTS = """
SELECT *, (
    SELECT min(leg) FROM curve_legs l
    WHERE upper(regexp_replace(l.hub, '[^0-9a-zA-Z]', '', 'g'))
            = upper(regexp_replace(u.hub, '[^0-9a-zA-Z]', '', 'g'))
        AND upper(regexp_replace(l.product, '[^0-9a-zA-Z]', '', 'g'))
            = upper(regexp_replace(u.product, '[^0-9a-zA-Z]', '', 'g'))) AS suggested_leg
FROM (
    SELECT hub, product, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
        count(DISTINCT desk_id) AS desk_count, max(modified_at) AS last_seen
    FROM settlement_rows ANTI JOIN curve_legs USING (hub, product)
    WHERE hub IS NOT NULL AND product IS NOT NULL GROUP BY hub, product) u"""

SETTLEMENT_PRICE_VERSIONS = f"""
WITH {LEG_QUOTES},
per_file AS (
    SELECT * FROM leg_quotes
    QUALIFY row_index = max(row_index) OVER (PARTITION BY source_file, leg, trade_date, strip)),
openings AS (
    SELECT * FROM per_file
    WINDOW w AS (PARTITION BY desk_id, leg, trade_date, strip ORDER BY modified_at, source_file)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w)
SELECT desk_id, leg, trade_date, strip, row_number() OVER v AS version_number, price, source_file,
    modified_at AS valid_from, lead(modified_at) OVER v AS valid_to
FROM openings
WINDOW v AS (PARTITION BY desk_id, leg, trade_date, strip ORDER BY modified_at, source_file)"""

CURVES_AS_KNOWN = f"""
WITH {LEG_QUOTES}
SELECT desk_id, leg, strip, trade_date, price, source_file FROM leg_quotes
WHERE modified_at <= TIMESTAMPTZ '2023-01-10 00:00:00+00'
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY desk_id, leg)
    AND row_number() OVER (
        PARTITION BY desk_id, leg, trade_date, strip
        ORDER BY modified_at DESC, source_file DESC, row_index DESC) = 1"""
