"""Expected results of the hourly price queries, in DuckDB SQL."""

from wattledger.config import LOCAL_ZONE
from wattledger.plans.inputs_sql import (
    RESPONSE_PRICES,
    RESPONSE_RECORDS,
    PRICES,
    RECORDS,
    is_peak_sql,
    local_time_sql,
    month,
)

_NODE_HUB_PRICES = f"""{PRICES},
pairs AS (
    SELECT plant_id, hub.ts_utc, hub.price_date, hub.local_time, hub.rt_lmp AS hub_lmp,
        node.rt_lmp AS node_lmp, node.rt_lmp - hub.rt_lmp AS basis
    FROM plants JOIN prices node ON node.location_code = node_code
    JOIN prices hub ON hub.location_code = hub_code AND hub.ts_utc = node.ts_utc)"""

PRICE_RESPONSE_FLATTEN = f"""
WITH {RESPONSE_RECORDS}
SELECT response_id, record_index, location_code, price_date, ts_utc,
    strftime({local_time_sql("ts_utc")}, '%Y-%m-%d %H:%M:%S') AS local_time, rt_lmp
FROM records"""

HOURLY_BASIS = f"""
WITH {PRICES}
SELECT plant_id, hub.ts_utc, hub.price_date, hub.local_time, hub.rt_lmp AS hub_lmp,
    node.rt_lmp AS node_lmp, node.rt_lmp - hub.rt_lmp AS basis
FROM plants JOIN prices hub ON hub.location_code = hub_code
LEFT JOIN prices node ON node.location_code = node_code AND node.ts_utc = hub.ts_utc
WHERE EXISTS (
    SELECT 1 FROM prices own
    WHERE own.location_code = node_code AND own.price_date = hub.price_date)"""

PRICES_WITH_DAILY_RANGE = f"""
WITH {PRICES},
days AS (
    SELECT location_code, price_date, min(rt_lmp) AS day_min, max(rt_lmp) AS day_max
    FROM prices GROUP BY ALL)
SELECT location_code, ts_utc, price_date, rt_lmp, day_min, day_max,
    (rt_lmp = day_min) IS TRUE AS is_low, (rt_lmp = day_max) IS TRUE AS is_high
FROM prices JOIN days USING (location_code, price_date)"""

PRICE_HOUR_COVERAGE = f"""
WITH {PRICES},
dated AS (SELECT *, CAST(local_time AS DATE) AS local_date FROM prices)
SELECT location_code, local_date,
    CAST((epoch(timezone('{LOCAL_ZONE}', CAST(local_date + 1 AS TIMESTAMP)))
        - epoch(timezone('{LOCAL_ZONE}', CAST(local_date AS TIMESTAMP)))) / 3600 AS BIGINT)
        AS expected_hours,
    count(DISTINCT floor(epoch(ts_utc) / 3600)) FILTER (rt_lmp IS NOT NULL) AS priced_hours,
    count(*) - count(rt_lmp) AS null_prices,
    count(*) FILTER (price_date <> local_date) AS misdated,
    priced_hours = expected_hours AS complete
FROM dated GROUP BY location_code, local_date"""

NEGATIVE_PRICE_EPISODES = f"""
WITH {PRICES},
steps AS (
    SELECT *, epoch(ts_utc) - lag(epoch(ts_utc)) OVER (PARTITION BY location_code ORDER BY ts_utc)
        AS elapsed
    FROM prices WHERE rt_lmp < 0),
episodes AS (
    SELECT *, count(*) FILTER (elapsed > 3600) OVER (PARTITION BY location_code ORDER BY ts_utc)
        AS episode
    FROM steps)
SELECT location_code, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts, count(*) AS negative_hours,
    min(rt_lmp) AS min_lmp, avg(rt_lmp) AS mean_lmp
FROM episodes GROUP BY location_code, episode"""

MONTHLY_PEAK_PRICES = f"""
WITH {PRICES},
blocks AS (SELECT *, {is_peak_sql("local_time")} AS peak FROM prices WHERE rt_lmp IS NOT NULL)
SELECT location_code, {month("local_time")} AS price_month, count(*) FILTER (peak) AS peak_hours,
    count(*) FILTER (NOT peak) AS off_peak_hours, avg(rt_lmp) FILTER (peak) AS peak_lmp,
    avg(rt_lmp) FILTER (NOT peak) AS off_peak_lmp, avg(rt_lmp) AS all_hours_lmp
FROM blocks GROUP BY ALL"""

BASIS_BY_HOUR_OF_DAY = f"""
WITH {_NODE_HUB_PRICES}
SELECT plant_id, {month("local_time")} AS price_month,
    CAST(hour(local_time) AS INTEGER) AS clock_hour, count(*) AS observations,
    avg(basis) AS mean_basis, median(CAST(basis AS DOUBLE)) AS median_basis,
    min(basis) AS worst_basis
FROM pairs WHERE basis IS NOT NULL GROUP BY ALL"""

NODE_HUB_HEDGE_RATIO = f"""
WITH {_NODE_HUB_PRICES}
SELECT plant_id, count(*) AS observations,
    CASE WHEN count(DISTINCT hub_lmp) > 1 THEN regr_slope(node_lmp, hub_lmp) END AS hedge_ratio,
    CASE WHEN count(DISTINCT hub_lmp) > 1 THEN regr_intercept(node_lmp, hub_lmp) END AS intercept,
    CASE WHEN count(DISTINCT hub_lmp) > 1 AND count(DISTINCT node_lmp) > 1
        THEN regr_r2(node_lmp, hub_lmp) END AS r_squared
FROM pairs WHERE basis IS NOT NULL GROUP BY plant_id"""

PAIRED_HOURLY_PRICES = (
    f"WITH {_NODE_HUB_PRICES} SELECT * EXCLUDE (local_time) FROM pairs"
)

DAILY_PRICE_RANGE = f"""
WITH {RESPONSE_PRICES}
SELECT location_code, price_date, count(rt_lmp) AS priced_hours, min(rt_lmp) AS lmp_min,
    max(rt_lmp) AS lmp_max, avg(rt_lmp) AS lmp_mean
FROM prices GROUP BY ALL"""

PRICE_SPIKE_ALERTS = f"""
WITH {RECORDS},
spikes AS (
    SELECT *, epoch(ts_utc) - lag(epoch(ts_utc)) OVER (PARTITION BY location_code ORDER BY ts_utc)
        AS elapsed
    FROM records WHERE rt_lmp >= 150 AND location_code IS NOT NULL AND ts_utc IS NOT NULL),
alerts AS (
    SELECT *, count(*) FILTER (elapsed >= 10800) OVER (PARTITION BY location_code ORDER BY ts_utc)
        AS alert
    FROM spikes)
SELECT location_code, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts,
    count(DISTINCT ts_utc) AS spike_hours, max(rt_lmp) AS max_lmp
FROM alerts GROUP BY location_code, alert"""
