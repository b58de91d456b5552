"""DuckDB SQL for the cleaned input views, as ``name AS (...)`` CTEs for use in a ``WITH`` clause."""

from __future__ import annotations

from wattledger.config import GAS, LOCAL_ZONE, POWER

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date_sql(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE)
        WHEN regexp_full_match({text}, '{_ISO_DATE_PATTERN}') THEN TRY_CAST({text} AS DATE) END"""


def parse_timestamp_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_ISO_DATE_PATTERN} {_TIME_PATTERN}')
        THEN TRY_CAST({text} AS TIMESTAMP) END"""


def parse_instant_sql(text: str) -> str:
    pattern = f"{_ISO_DATE_PATTERN}T{_TIME_PATTERN}[.][0-9]{{3}}(Z|[+-][0-9]{{2}}:?[0-9]{{2}})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def local_time_sql(timestamp_expr: str) -> str:
    return f"timezone('{LOCAL_ZONE}', {timestamp_expr})"


def month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def is_peak_sql(local_time: str) -> str:
    return f"(isodow({local_time}) <= 5 AND hour({local_time}) BETWEEN 6 AND 21)"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"CAST({numerator} AS DOUBLE) / CAST(nullif({denominator}, 0) AS DOUBLE)"


def latest_intervals_sql(cte_name: str, table: str) -> str:
    return f"""
{cte_name}_timed AS (
    SELECT *, {parse_timestamp_sql("interval_text")} AS interval_start,
        CAST(interval_start AS DATE) AS report_date
    FROM {table} WHERE interval_start IS NOT NULL),
{cte_name}_files AS (
    SELECT plant_id, report_date, first(source_file ORDER BY modified_at DESC, source_file DESC)
        AS source_file
    FROM {cte_name}_timed GROUP BY plant_id, report_date),
{cte_name} AS (
    SELECT * FROM {cte_name}_timed JOIN {cte_name}_files USING (plant_id, report_date, source_file))"""


REVENUE = latest_intervals_sql("revenue", "revenue_rows")
GENERATION = latest_intervals_sql("generation", "generation_rows")

SHEET_ROWS = f"""
sheet_rows AS (
    SELECT *, {parse_timestamp_sql("interval_text")} AS interval_start,
        row_index = 0 AND interval_text IS NOT DISTINCT FROM '(All)' AS is_total
    FROM (
        SELECT 'revenue' AS sheet, * RENAME (amount AS cell_value) FROM revenue_rows
        UNION ALL BY NAME
        SELECT 'generation' AS sheet, * RENAME (metered_output AS cell_value)
        FROM generation_rows))"""

_LATEST_PRICES = f"""
prices AS (
    SELECT location_code, ts_utc, price_date, rt_lmp, {local_time_sql("ts_utc")} AS local_time
    FROM records
    WHERE location_code IS NOT NULL AND ts_utc IS NOT NULL AND price_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_code, ts_utc
        ORDER BY fetched_at DESC, rt_lmp DESC NULLS LAST, price_date DESC) = 1)"""

RECORDS = f"""
records AS (
    SELECT location_code, rt_lmp, fetched_at, {parse_date_sql("date_text")} AS price_date,
        {parse_instant_sql("instant_text")} AS ts_utc
    FROM price_records)"""

RESPONSE_RECORDS = f"""
answers AS (
    SELECT response_id, fetched_at,
        json_extract(TRY_CAST(response_body AS JSON), '$.lmp[*]') AS elements
    FROM price_responses),
records AS (
    SELECT response_id, fetched_at, record_index,
        json_extract_string(element, '$.location') AS location_code,
        {parse_date_sql("json_extract_string(element, '$.date')")} AS price_date,
        {parse_instant_sql("json_extract_string(element, '$.timestamp')")} AS ts_utc,
        TRY_CAST(json_extract_string(element, '$.rt_lmp') AS DECIMAL(18, 6)) AS rt_lmp
    FROM (
        SELECT response_id, fetched_at, unnest(elements) AS element,
            generate_subscripts(elements, 1) - 1 AS record_index
        FROM answers))"""

PRICES = f"{RECORDS}, {_LATEST_PRICES}"
RESPONSE_PRICES = f"{RESPONSE_RECORDS}, {_LATEST_PRICES}"

DATED_ROWS = f"""
dated_rows AS (
    SELECT * EXCLUDE (stated),
        CASE WHEN trade_date_text IS NULL
            THEN first_value(stated IGNORE NULLS) OVER (
                PARTITION BY source_file ORDER BY row_index
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
            ELSE stated END AS trade_date
    FROM (
        SELECT *, {parse_date_sql("trade_date_text")} AS stated, {parse_date_sql("strip_text")} AS strip
        FROM settlement_rows))"""

LEG_QUOTES = f"""{DATED_ROWS},
leg_quotes AS (
    SELECT * FROM dated_rows JOIN curve_legs USING (hub, product)
    WHERE trade_date IS NOT NULL AND strip IS NOT NULL)"""

_UNPIVOTED_LEGS = "\n    UNION ALL ".join(
    f"SELECT desk_id, trade_date, strip, '{market.name}' AS market, '{leg}' AS leg, {leg} AS price "
    f"FROM {market.name}_store"
    for market in (GAS, POWER)
    for leg in market.legs
)

STORED_PRICES = f"""
cells AS ({_UNPIVOTED_LEGS}),
stored AS (SELECT * FROM cells WHERE price IS NOT NULL)"""

FRONT_CONTRACTS = """
fronts AS (
    SELECT desk_id, trade_date, strip, henry_hub FROM gas_store
    WHERE henry_hub IS NOT NULL AND henry_hub_expiration >= trade_date
    QUALIFY row_number() OVER (PARTITION BY desk_id, trade_date ORDER BY strip) = 1)"""

STRIP_HOURS = f"""
strip_hours AS (
    SELECT strip, CAST(16 * count_if(isodow({month("strip")} + CAST(n AS INTEGER)) <= 5) AS BIGINT)
            AS peak_hours,
        24 * count(*) - peak_hours AS off_peak_hours
    FROM (
        SELECT strip, unnest(range(day(last_day(strip)))) AS n
        FROM (SELECT DISTINCT strip FROM power_store))
    GROUP BY strip)"""

LATEST_HOUSTON_CURVES = """
newest AS (
    SELECT desk_id, trade_date, strip, houston_hub_on_peak_rt AS on_peak,
        houston_hub_off_peak_rt AS off_peak
    FROM power_store
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY desk_id)
        AND strip > last_day(trade_date) AND on_peak IS NOT NULL AND off_peak IS NOT NULL)"""
