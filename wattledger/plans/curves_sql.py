"""DuckDB SQL reference implementations of the stored curve queries."""

from wattledger.config import LOCAL_ZONE
from wattledger.plans.inputs_sql import (
    FRONT_CONTRACTS,
    LATEST_HOUSTON_CURVES,
    PRICES,
    STORED_PRICES,
    STRIP_HOURS,
    is_peak_sql,
    local_time_sql,
    month,
    safe_divide_sql,
)

_HOUSTON_HISTORY = f"""{PRICES},
history AS (
    SELECT *, {is_peak_sql("local_time")} AS is_peak, hour(local_time) AS clock_hour
    FROM prices WHERE location_code = 'HB_HOUSTON' AND rt_lmp IS NOT NULL)"""

POWER_CSV_EXPORT = """
SELECT desk_id, row_number() OVER (PARTITION BY desk_id ORDER BY trade_date, strip) AS line_number,
    * EXCLUDE (desk_id)
FROM power_store"""

CURVE_CONTROL_TOTALS = f"""
WITH {STORED_PRICES},
expirations AS (
    SELECT 'gas' AS market, desk_id, trade_date, max(henry_hub_expiration) AS last_expiration
    FROM gas_store GROUP BY desk_id, trade_date)
SELECT market, desk_id, trade_date, count(DISTINCT strip) AS strips, min(strip) AS first_strip,
    max(strip) AS last_strip, count(price) AS prices, coalesce(sum(price), 0) AS price_total,
    last_expiration
FROM cells LEFT JOIN expirations USING (market, desk_id, trade_date) GROUP BY ALL"""

LATEST_FORWARD_CURVES = f"""
WITH {STORED_PRICES},
newest AS (
    SELECT * FROM cells QUALIFY trade_date = max(trade_date) OVER (PARTITION BY desk_id, market))
SELECT desk_id, leg, row_number() OVER (PARTITION BY desk_id, leg ORDER BY strip) AS slot,
    trade_date, strip, price
FROM newest WHERE strip > last_day(trade_date)"""

MISSING_TRADE_DATES = """
WITH loaded AS (
    SELECT desk_id, 'gas' AS market, trade_date FROM gas_store
    UNION SELECT desk_id, 'power', trade_date FROM power_store),
spans AS (
    SELECT desk_id, unnest(['gas', 'power']) AS market, min(trade_date) AS opened,
        max(trade_date) AS closed
    FROM loaded GROUP BY desk_id),
missing AS (
    SELECT desk_id, market, trade_date
    FROM spans JOIN (SELECT DISTINCT trade_date FROM loaded) ON trade_date BETWEEN opened AND closed
    EXCEPT SELECT * FROM loaded)
SELECT m.*, l.trade_date AS last_loaded
FROM missing m ASOF LEFT JOIN loaded l
    ON l.desk_id = m.desk_id AND l.market = m.market AND m.trade_date > l.trade_date"""

CURVE_COVERAGE = f"""
WITH {STORED_PRICES},
marked AS (SELECT *, CASE WHEN price IS NOT NULL THEN strip END AS priced FROM cells)
SELECT desk_id, leg, trade_date, count(priced) AS priced_strips, min(priced) AS first_strip,
    max(priced) AS last_strip,
    coalesce(date_diff('month', first_strip, last_strip) + 1 - count(DISTINCT {month("priced")}), 0)
        AS holes
FROM marked GROUP BY desk_id, leg, trade_date"""

STALE_PRICE_RUNS = f"""
WITH {STORED_PRICES},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY desk_id, leg, strip ORDER BY trade_date)
        - row_number() OVER (PARTITION BY desk_id, leg, strip, price ORDER BY trade_date) AS run
    FROM stored)
SELECT desk_id, leg, strip, min(trade_date) AS first_date, max(trade_date) AS last_date, price,
    count(*) AS observations
FROM runs GROUP BY desk_id, leg, strip, price, run HAVING observations >= 5"""

DESK_PRICE_OUTLIERS = f"""
WITH {STORED_PRICES},
medians AS (
    SELECT leg, trade_date, strip, desks,
        (CAST(ordered[(desks + 1) // 2] AS DECIMAL(28, 6)) + ordered[desks // 2 + 1]) * 0.5
            AS middle
    FROM (
        SELECT leg, trade_date, strip, count(*) AS desks, list(price ORDER BY price) AS ordered
        FROM stored GROUP BY ALL))
SELECT desk_id, leg, trade_date, strip, price, CAST(middle AS DOUBLE) AS median_price, desks
FROM stored JOIN medians USING (leg, trade_date, strip)
WHERE abs(price - middle) > 0.05 + 0.25 * abs(middle)"""

CURVE_GAP_FILL = f"""
WITH {STORED_PRICES},
spans AS (
    SELECT desk_id, leg, trade_date, min(strip) AS opened, max(strip) AS closed
    FROM stored GROUP BY ALL),
months AS (
    SELECT desk_id, leg, trade_date,
        CAST(unnest(range({month("opened")}, closed, INTERVAL 1 MONTH)) AS DATE) AS strip
    FROM spans),
around AS (
    SELECT desk_id, leg, trade_date, strip, price,
        max(CASE WHEN price IS NOT NULL THEN strip END) OVER up AS left_strip,
        min(CASE WHEN price IS NOT NULL THEN strip END) OVER down AS right_strip,
        last_value(price IGNORE NULLS) OVER up AS left_price,
        last_value(price IGNORE NULLS) OVER down AS right_price
    FROM months FULL JOIN stored USING (desk_id, leg, trade_date, strip)
    WINDOW up AS (PARTITION BY desk_id, leg, trade_date ORDER BY strip),
        down AS (PARTITION BY desk_id, leg, trade_date ORDER BY strip DESC))
SELECT desk_id, leg, trade_date, strip, left_strip, right_strip,
    (left_price * (right_strip - strip) + right_price * (strip - left_strip))
        / (right_strip - left_strip) AS filled_price
FROM around WHERE price IS NULL AND left_strip IS NOT NULL"""

GAS_DELIVERED_PRICES = f"""
WITH {STORED_PRICES}
SELECT desk_id, trade_date, strip, leg, price AS basis, henry_hub + price AS delivered_price,
    price = min(price) OVER (PARTITION BY desk_id, trade_date, strip) AS is_cheapest
FROM stored JOIN gas_store USING (desk_id, trade_date, strip)
WHERE market = 'gas' AND leg <> 'henry_hub'"""

SPARK_SPREADS = f"""
WITH {STORED_PRICES}
SELECT desk_id, trade_date, strip, p.leg AS power_leg, g.leg AS gas_leg, p.price AS power_price,
    henry_hub + g.price AS gas_price, power_price - 7 * gas_price AS spark_spread,
    {safe_divide_sql("power_price", "greatest(gas_price, 0)")} AS implied_heat_rate
FROM gas_store JOIN stored p USING (desk_id, trade_date, strip)
JOIN stored g USING (desk_id, trade_date, strip)
WHERE henry_hub IS NOT NULL AND p.leg IN ('ad_hub_on_peak', 'ad_hub_off_peak')
    AND g.leg IN ('eastern_gas_south', 'tgp_z4_200l')"""

CALENDAR_STRIP_AVERAGES = f"""
WITH {STORED_PRICES}
SELECT desk_id, leg, trade_date, CAST(year(strip) AS INTEGER) AS delivery_year,
    count(*) AS priced_strips, count(DISTINCT month(strip)) = 12 AS complete,
    sum(price * day(last_day(strip))) / sum(day(last_day(strip))) AS mean_price,
    min(price) AS min_price, max(price) AS max_price
FROM stored GROUP BY ALL"""

AROUND_THE_CLOCK_CURVES = f"""
WITH {STORED_PRICES}, {STRIP_HOURS}
SELECT desk_id, trade_date, strip, regexp_replace(leg, '_(on|off)_peak', '') AS power_hub,
    peak_hours, off_peak_hours,
    CASE WHEN count(*) = 2
        THEN sum(price * if(contains(leg, '_on_peak'), peak_hours, off_peak_hours))
            / (peak_hours + off_peak_hours) END AS all_hours_price
FROM stored JOIN strip_hours USING (strip) WHERE contains(leg, '_peak')
GROUP BY desk_id, trade_date, strip, power_hub, peak_hours, off_peak_hours"""

CURVE_DAILY_CHANGES = f"""
WITH {STORED_PRICES}
SELECT t.desk_id, t.leg, t.strip, t.trade_date, t.price, p.trade_date AS previous_date,
    p.price AS previous_price, t.price - p.price AS price_change,
    {safe_divide_sql("price_change", "abs(p.price)")} AS relative_change
FROM stored t ASOF LEFT JOIN stored p
    ON p.desk_id = t.desk_id AND p.leg = t.leg AND p.strip = t.strip
        AND t.trade_date > p.trade_date"""

FRONT_MONTH_SERIES = f"""
WITH {FRONT_CONTRACTS},
gaps AS (
    SELECT t.desk_id, t.trade_date, t.strip, t.henry_hub AS price,
        (t.strip <> p.strip) IS TRUE AS rolled, coalesce(eve.henry_hub - p.henry_hub, 0) AS roll_gap
    FROM fronts t ASOF LEFT JOIN fronts p ON p.desk_id = t.desk_id AND t.trade_date > p.trade_date
    LEFT JOIN gas_store eve
        ON eve.desk_id = t.desk_id AND eve.trade_date = p.trade_date AND eve.strip = t.strip)
SELECT *, price + sum(roll_gap) OVER (PARTITION BY desk_id)
    - sum(roll_gap) OVER (PARTITION BY desk_id ORDER BY trade_date) AS adjusted_price
FROM gaps"""

VOLATILITY_TERM_STRUCTURE = f"""
WITH {STORED_PRICES},
moves AS (
    SELECT desk_id, leg, CAST(date_diff('month', trade_date, strip) AS INTEGER) AS months_ahead,
        ln(price / lag(price) OVER (PARTITION BY desk_id, leg, strip ORDER BY trade_date)) AS move
    FROM stored JOIN curve_legs USING (leg) WHERE leg_kind <> 'basis' AND price > 0)
SELECT desk_id, leg, months_ahead, count(move) AS return_count,
    stddev_samp(move) * sqrt(252) AS volatility
FROM moves GROUP BY ALL HAVING return_count >= 2"""

EWMA_GAS_VOLATILITY = """
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT desk_id, strip, trade_date, row_number() OVER w AS n,
        ln(henry_hub / lag(henry_hub) OVER w) AS log_return
    FROM gas_store WHERE henry_hub > 0
    WINDOW w AS (PARTITION BY desk_id, strip ORDER BY trade_date)),
smoothed AS (
    SELECT *, log_return * log_return AS weighted FROM moves WHERE n = 2
    UNION ALL
    SELECT m.*, 0.94 * s.weighted + 0.06 * m.log_return * m.log_return
    FROM smoothed s JOIN moves m ON m.desk_id = s.desk_id AND m.strip = s.strip AND m.n = s.n + 1)
SELECT desk_id, strip, trade_date, log_return, sqrt(252 * weighted) AS volatility FROM smoothed"""

GAS_POWER_CORRELATION = f"""
WITH {STORED_PRICES},
moves AS (
    SELECT desk_id, leg, henry_hub - lag(henry_hub) OVER w AS x, price - lag(price) OVER w AS y
    FROM stored JOIN gas_store USING (desk_id, trade_date, strip)
    WHERE market = 'power' AND henry_hub IS NOT NULL
    WINDOW w AS (PARTITION BY desk_id, leg, strip ORDER BY trade_date))
SELECT desk_id, leg, count(*) AS pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
FROM moves WHERE x IS NOT NULL GROUP BY desk_id, leg"""

FORWARD_VS_REALIZED = f"""
WITH {STORED_PRICES}, {_HOUSTON_HISTORY},
forwards AS (
    SELECT * FROM stored
    WHERE leg IN ('houston_hub_on_peak_rt', 'houston_hub_off_peak_rt') AND trade_date < strip
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY desk_id, leg, strip))
SELECT desk_id, leg, strip, trade_date, price AS forward_price, count(*) AS realized_hours,
    avg(rt_lmp) AS realized_price, price - realized_price AS premium
FROM forwards JOIN history
    ON {month("strip")} = {month("local_time")} AND is_peak = (leg = 'houston_hub_on_peak_rt')
GROUP BY desk_id, leg, strip, trade_date, price"""

HOURLY_FORWARD_CURVE = f"""
WITH {LATEST_HOUSTON_CURVES}, {_HOUSTON_HISTORY},
instants AS (
    SELECT *, to_timestamp(unnest(range(
        CAST(epoch(timezone('{LOCAL_ZONE}', CAST(strip AS TIMESTAMP))) AS BIGINT),
        CAST(epoch(timezone('{LOCAL_ZONE}', strip + INTERVAL 1 MONTH)) AS BIGINT), 3600))) AS ts_utc
    FROM newest WHERE day(strip) = 1),
clocked AS (
    SELECT *, {local_time_sql("ts_utc")} AS local_time, {is_peak_sql("local_time")} AS is_peak,
        hour(local_time) AS clock_hour
    FROM instants),
shaped AS (
    SELECT clocked.*, coalesce(by_hour, by_block, 0) AS shape FROM clocked
    LEFT JOIN (SELECT is_peak, clock_hour, avg(rt_lmp) AS by_hour FROM history GROUP BY ALL)
        USING (is_peak, clock_hour)
    LEFT JOIN (SELECT is_peak, avg(rt_lmp) AS by_block FROM history GROUP BY ALL) USING (is_peak))
SELECT desk_id, ts_utc, trade_date, strip, is_peak,
    if(is_peak, on_peak, off_peak) + shape - avg(shape) OVER (PARTITION BY desk_id, strip, is_peak)
        AS price
FROM shaped"""
