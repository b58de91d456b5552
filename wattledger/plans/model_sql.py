"""Expected results of the financial model queries, in DuckDB SQL."""

from wattledger.plans.inputs_sql import STORED_PRICES, month, safe_divide_sql

_EXPIRIES = """
expiries AS (
    SELECT d.desk_id, d.trade_date, count(expiration) AS candidates, max(expiration) AS expiry
    FROM (SELECT desk_id, trade_date FROM gas_store
        UNION SELECT desk_id, trade_date FROM power_store) d
    LEFT JOIN (SELECT DISTINCT desk_id, henry_hub_expiration AS expiration FROM gas_store) e
        ON e.desk_id = d.desk_id AND year(expiration) = year(d.trade_date)
            AND month(expiration) = month(d.trade_date)
    GROUP BY d.desk_id, d.trade_date)"""

_INPUTS = f"""{STORED_PRICES}, {_EXPIRIES},
inputs AS MATERIALIZED (
    SELECT desk_id, trade_date, leg AS curve,
        row_number() OVER (PARTITION BY desk_id, trade_date, leg ORDER BY strip) AS slot,
        strip, price, model_column || (slot + 3) AS cell
    FROM cells JOIN curve_legs USING (leg) JOIN expiries USING (desk_id, trade_date)
    WHERE model_column IS NOT NULL AND expiry IS NOT NULL AND strip > last_day(trade_date)
    QUALIFY slot > 1 OR leg <> 'henry_hub' OR trade_date <= expiry)"""

_SNAPSHOTS = f"""{_INPUTS},
grid AS (
    SELECT * FROM (SELECT DISTINCT desk_id, trade_date AS snapshot_date FROM inputs)
    JOIN (SELECT DISTINCT desk_id, curve, slot FROM inputs) USING (desk_id)),
snapshots AS (
    SELECT g.*, strftime(snapshot_date, '%m_%d_%Y') AS label, trade_date, strip, price
    FROM grid g ASOF JOIN inputs i
        ON i.desk_id = g.desk_id AND i.curve = g.curve AND i.slot = g.slot
            AND snapshot_date >= trade_date)"""

EXPIRY_LOOKUP = f"""
WITH {_EXPIRIES}
SELECT *, trade_date > expiry AS rolled, last_day(trade_date) + 1 AS first_strip FROM expiries"""

EXPIRY_ROLL_AUDIT = f"""
WITH {_EXPIRIES}
SELECT desk_id, trade_date, expiry, strip AS dropped_strip, henry_hub AS dropped_price,
    henry_hub_expiration AS dropped_expiration,
    strip > last_day(last_day(trade_date) + 1) AS dropped_live
FROM gas_store JOIN expiries USING (desk_id, trade_date)
WHERE trade_date > expiry AND strip > last_day(trade_date)
QUALIFY strip = min(strip) OVER (PARTITION BY desk_id, trade_date)"""

MODEL_INPUTS_HISTORY = f"WITH {_INPUTS} SELECT * FROM inputs"

MODEL_REFRESH = f"""
WITH {_INPUTS}
SELECT desk_id, curve, slot, trade_date, strip, price, cell FROM inputs
WHERE trade_date = DATE '2022-12-16'"""

MODEL_INPUT_SHEET = f"""
WITH {_INPUTS}
SELECT * FROM (
    SELECT desk_id, slot + 3 AS sheet_row, trade_date, curve, price FROM inputs
    WHERE trade_date = DATE '2022-12-16')
PIVOT (first(price) FOR curve IN (
    'ad_hub_on_peak', 'ad_hub_off_peak', 'henry_hub', 'eastern_gas_south', 'tgp_z4_200l'))"""

MODEL_PUBLISH_REPLAY = f"""
WITH {_INPUTS}
SELECT desk_id, curve, slot, trade_date, strip, price,
    max(trade_date) OVER (PARTITION BY desk_id) AS model_date, trade_date < model_date AS stale
FROM inputs QUALIFY trade_date = max(trade_date) OVER (PARTITION BY desk_id, curve, slot)"""

MODEL_SNAPSHOT_HISTORY = f"WITH {_SNAPSHOTS} SELECT * FROM snapshots"

MODEL_KEY_DATA_REPORT = f"""
WITH {_SNAPSHOTS},
newest AS (
    SELECT * FROM snapshots WHERE strip > last_day(snapshot_date)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY desk_id, snapshot_date, curve, strip)),
months AS (
    SELECT desk_id, snapshot_date, strip, {month("strip")} AS delivery,
        date_diff('month', snapshot_date, strip) <= 12 AS is_near,
        max(price) FILTER (curve = 'ad_hub_on_peak') AS on_peak,
        max(price) FILTER (curve = 'ad_hub_off_peak') AS off_peak,
        CAST(max(price) FILTER (curve = 'henry_hub')
            + min(price) FILTER (curve IN ('eastern_gas_south', 'tgp_z4_200l')) AS DOUBLE) AS fuel
    FROM newest GROUP BY desk_id, snapshot_date, strip),
margins AS (
    SELECT *, day(last_day(delivery)) AS month_days,
        16 * len([n FOR n IN range(month_days) IF isodow(delivery + CAST(n AS INTEGER)) <= 5])
            AS peak_hours,
        (on_peak * peak_hours + off_peak * (24 * month_days - peak_hours)) / (24 * month_days)
            AS sale,
        sale - 7 * fuel AS margin
    FROM months),
figures AS (
    SELECT desk_id, snapshot_date AS trade_date,
        min(strip) FILTER (margin IS NOT NULL) AS front_strip,
        arg_min(sale, strip) FILTER (margin IS NOT NULL) AS front_power_price,
        arg_min(fuel, strip) FILTER (margin IS NOT NULL) AS front_gas_price,
        avg(sale) FILTER (is_near) AS year_power_price,
        avg(fuel) FILTER (is_near) AS year_gas_price,
        avg(sale) AS curve_power_price, avg(fuel) AS curve_gas_price,
        count(margin) AS spread_months, avg(margin) AS spark_spread,
        {safe_divide_sql("sum(sale + 0 * fuel)", "greatest(sum(fuel + 0 * sale), 0)")} AS implied_heat_rate
    FROM margins GROUP BY desk_id, snapshot_date),
counts AS (
    SELECT desk_id, snapshot_date AS trade_date, count(*) AS cells,
        count(*) FILTER (s.trade_date <> snapshot_date) AS stale_cells,
        count(*) - count(price) AS blank_cells,
        count(DISTINCT slot) FILTER (strip <> first_strip) AS misaligned_slots
    FROM (SELECT *, min(strip) OVER (PARTITION BY desk_id, snapshot_date, slot) AS first_strip
        FROM snapshots) s
    GROUP BY desk_id, snapshot_date),
lines AS (
    SELECT * REPLACE (coalesce(spread_months, 0) AS spread_months)
    FROM counts LEFT JOIN figures USING (desk_id, trade_date))
SELECT t.*, p.trade_date AS previous_date, t.spark_spread - p.spark_spread AS spread_change
FROM lines t ASOF LEFT JOIN lines p ON p.desk_id = t.desk_id AND t.trade_date > p.trade_date"""

MODEL_CURVE_DIGEST = f"""
WITH {STORED_PRICES},
used AS (
    SELECT * FROM stored
    WHERE date_diff('month', trade_date, strip) BETWEEN 1 AND 12 AND leg IN (
        'ad_hub_on_peak', 'ad_hub_off_peak', 'henry_hub', 'eastern_gas_south', 'tgp_z4_200l')),
dates AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY desk_id, leg ORDER BY trade_date) AS previous_date
    FROM (SELECT DISTINCT desk_id, leg, trade_date FROM used))
SELECT t.desk_id, t.leg AS curve, t.trade_date, count(*) AS priced_strips,
    avg(t.price) AS year_price, min(t.strip) AS front_strip,
    arg_min(t.price, t.strip) AS front_price, previous_date, avg(t.price - p.price) AS mean_move
FROM used t JOIN dates USING (desk_id, leg, trade_date)
LEFT JOIN stored p
    ON p.desk_id = t.desk_id AND p.leg = t.leg AND p.strip = t.strip
        AND p.trade_date = previous_date
GROUP BY t.desk_id, t.leg, t.trade_date, previous_date"""
