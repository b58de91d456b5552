"""Expected results of the plant queries, in DuckDB SQL."""

from wattledger.config import LOCAL_ZONE
from wattledger.plans.inputs_sql import (
    FRONT_CONTRACTS,
    GENERATION,
    LATEST_HOUSTON_CURVES,
    PRICES,
    REVENUE,
    SHEET_ROWS,
    STRIP_HOURS,
    local_time_sql,
    month,
    safe_divide_sql,
)

_NEW_REPORT_ROWS = f"""{SHEET_ROWS}, {PRICES},
accepted AS (
    SELECT *, CAST(interval_start AS DATE) AS report_date FROM sheet_rows
    WHERE interval_start IS NOT NULL AND source_file NOT IN (
        SELECT source_file FROM sheet_rows
        WHERE interval_text IS NOT NULL AND interval_start IS NULL AND NOT is_total)),
earned AS (
    SELECT source_file, plant_id, report_date, coalesce(sum(cell_value), 0) AS revenue
    FROM accepted WHERE sheet = 'revenue' GROUP BY source_file, modified_at, plant_id, report_date
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, report_date ORDER BY modified_at DESC, source_file DESC) = 1),
produced AS (
    SELECT source_file, report_date, coalesce(sum(cell_value), 0) AS energy,
        max(cell_value) AS gen_mw_max
    FROM accepted WHERE sheet = 'generation' GROUP BY ALL),
priced AS (
    SELECT plant_id, hub.price_date AS report_date, min(node.rt_lmp) AS lmp_min,
        max(node.rt_lmp) AS lmp_max, avg(node.rt_lmp - hub.rt_lmp) AS basis
    FROM plants JOIN prices hub ON hub.location_code = hub_code
    LEFT JOIN prices node ON node.location_code = node_code AND node.ts_utc = hub.ts_utc
    GROUP BY ALL),
batch AS (
    SELECT plant_id, report_date, CAST(revenue AS DECIMAL(18, 6)) AS gen_revenue,
        CAST(energy AS DECIMAL(18, 6)) AS gen_mw, gen_mw_max, lmp_min,
        {safe_divide_sql("revenue", "energy")} AS lmp_realized, lmp_max, basis
    FROM earned LEFT JOIN produced USING (source_file, report_date)
    LEFT JOIN priced USING (plant_id, report_date))"""

_HOURLY_PRICES = f"""{PRICES},
hour_prices AS (
    SELECT location_code, date_trunc('hour', local_time) AS local_hour, avg(rt_lmp) AS lmp
    FROM prices WHERE rt_lmp IS NOT NULL GROUP BY ALL)"""

_HOURLY_OUTPUT = f"""{GENERATION},
hour_output AS (
    SELECT plant_id, date_trunc('hour', interval_start) AS local_hour, sum(metered_output) AS energy
    FROM generation GROUP BY ALL HAVING energy IS NOT NULL)"""

DAILY_REPORT = f"""
WITH {_NEW_REPORT_ROWS}
SELECT batch.*, source_file FROM batch JOIN earned USING (plant_id, report_date)"""

DAILY_REPORT_BACKFILL = f"""
WITH {_NEW_REPORT_ROWS}
SELECT * FROM batch
UNION ALL SELECT * FROM daily_store ANTI JOIN batch USING (plant_id, report_date)"""

DATABASE_REPORT_UPSERT = f"""
WITH {_NEW_REPORT_ROWS}
SELECT *, 'inserted' AS change_kind FROM batch ANTI JOIN daily_store USING (plant_id, report_date)
UNION ALL SELECT *, 'replaced' FROM batch SEMI JOIN daily_store USING (plant_id, report_date)
UNION ALL SELECT *, 'kept' FROM daily_store ANTI JOIN batch USING (plant_id, report_date)"""

_EXACT_MEASURES = ("gen_revenue", "gen_mw", "gen_mw_max", "lmp_min", "lmp_max")
_ROUNDED_MEASURES = ("lmp_realized", "basis")
_MEASURES_DIFFER = " OR ".join(
    [f"b.{name} IS DISTINCT FROM s.{name}" for name in _EXACT_MEASURES]
    + [f"(b.{name} IS NULL) <> (s.{name} IS NULL)" for name in _ROUNDED_MEASURES]
    + [f"coalesce(abs(b.{name} - s.{name}), 0) > 1e-6" for name in _ROUNDED_MEASURES]
)
_NULLED_VALUE_COUNT = " + ".join(
    f"count(s.{name}) FILTER (b.{name} IS NULL)"
    for name in _EXACT_MEASURES + _ROUNDED_MEASURES
)

REPORT_UPSERT_PREVIEW = f"""
WITH {_NEW_REPORT_ROWS},
rest AS (
    SELECT plant_id, {month("report_date")} AS report_month, count(*) AS days
    FROM daily_store ANTI JOIN batch USING (plant_id, report_date) GROUP BY ALL),
compared AS (
    SELECT plant_id, {month("report_date")} AS report_month,
        count(*) - count(s.plant_id) AS inserted,
        count(s.plant_id) FILTER ({_MEASURES_DIFFER}) AS updated, count(s.plant_id) AS matched,
        {_NULLED_VALUE_COUNT} AS erased_values,
        sum(coalesce(b.gen_revenue, 0)) - sum(coalesce(s.gen_revenue, 0)) AS revenue_change
    FROM batch b LEFT JOIN daily_store s USING (plant_id, report_date) GROUP BY 1, 2)
SELECT plant_id, report_month, inserted, updated, matched - updated AS unchanged,
    coalesce(days, 0) AS untouched, erased_values, revenue_change
FROM compared LEFT JOIN rest USING (plant_id, report_month)"""

REPORT_LINES = f"""
WITH days AS (SELECT {month("report_date")} AS report_month, * FROM daily_store)
SELECT plant_id, report_month,
    row_number() OVER (PARTITION BY plant_id, report_month ORDER BY report_date) AS line_number,
    * EXCLUDE (plant_id, report_month)
FROM days
UNION ALL
SELECT plant_id, report_month, count(*) + 1, NULL, coalesce(sum(gen_revenue), 0),
    coalesce(sum(gen_mw), 0), max(gen_mw_max), min(lmp_min),
    {safe_divide_sql("coalesce(sum(gen_revenue), 0)", "sum(gen_mw)")}, max(lmp_max), avg(basis)
FROM days GROUP BY plant_id, report_month"""

MONTHLY_REVENUE = f"""
WITH {REVENUE}
SELECT plant_id, {month("report_date")} AS report_month,
    count(DISTINCT report_date) AS days_reported, max(report_date) AS through_date,
    coalesce(sum(amount), 0) AS gen_revenue
FROM revenue GROUP BY ALL"""

LATEST_MAIL_ATTACHMENT = """
SELECT mailbox, folder, message_id, received_at, attachments[1].file_name AS file_name,
    octet_length(attachments[1].file_bytes) AS size_bytes,
    sha256(attachments[1].file_bytes) AS sha256
FROM mail_messages
QUALIFY row_number() OVER (
    PARTITION BY mailbox, folder ORDER BY received_at DESC NULLS LAST, message_id DESC) = 1"""

GENERATION_WITH_DAILY_PEAK = f"""
WITH {GENERATION},
peaks AS (
    SELECT plant_id, report_date, max(metered_output) AS day_peak FROM generation GROUP BY ALL)
SELECT source_file, row_index, plant_id, report_date, interval_start, metered_output, day_peak,
    (metered_output = day_peak) IS TRUE AS is_peak
FROM generation JOIN peaks USING (plant_id, report_date)"""

SHEET_QUARANTINE = f"""
WITH {SHEET_ROWS}
SELECT sheet, source_file, row_index, plant_id, interval_text,
    CASE WHEN interval_text IS NULL THEN 'blank_time'
        WHEN interval_text = '(All)' THEN 'misplaced_total'
        WHEN interval_start IS NULL THEN 'bad_time' ELSE 'missing_value' END AS reason,
    interval_text IS NOT NULL AND interval_start IS NULL AS rejects_file
FROM sheet_rows WHERE NOT is_total AND (interval_start IS NULL OR cell_value IS NULL)"""

SHEET_TOTAL_RECONCILIATION = f"""
WITH {SHEET_ROWS}
SELECT *, stated_total - interval_total AS difference,
    CASE WHEN abs(difference) <= 0.01 THEN 'match' WHEN abs(difference) > 0.01 THEN 'mismatch'
        ELSE 'no_total' END AS verdict
FROM (
    SELECT sheet, source_file, plant_id, min(cell_value) FILTER (is_total) AS stated_total,
        count(interval_start) AS intervals,
        coalesce(sum(cell_value) FILTER (interval_start IS NOT NULL), 0) AS interval_total
    FROM sheet_rows GROUP BY ALL)"""

METER_GAPS = f"""
WITH {GENERATION},
grid AS (
    SELECT plant_id, report_date,
        report_date + to_minutes(unnest(range(0, 1440, interval_minutes))) AS interval_start
    FROM generation_files JOIN plants USING (plant_id)),
expected AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id, report_date ORDER BY interval_start) AS n
    FROM grid WHERE {local_time_sql(f"timezone('{LOCAL_ZONE}', interval_start)")} = interval_start),
missing AS (
    SELECT *, n - row_number() OVER (PARTITION BY plant_id, report_date ORDER BY n) AS run
    FROM expected ANTI JOIN (SELECT * FROM generation WHERE metered_output IS NOT NULL)
        USING (plant_id, interval_start))
SELECT plant_id, min(interval_start) AS gap_start, max(interval_start) AS gap_end,
    count(*) AS missing_intervals
FROM missing GROUP BY plant_id, report_date, run"""

REVENUE_RESTATEMENTS = f"""
WITH {SHEET_ROWS},
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY plant_id, report_date ORDER BY modified_at, source_file) AS version_number
    FROM (
        SELECT plant_id, CAST(interval_start AS DATE) AS report_date, source_file, modified_at,
            coalesce(sum(cell_value), 0) AS gen_revenue
        FROM sheet_rows WHERE sheet = 'revenue' AND interval_start IS NOT NULL GROUP BY ALL))
SELECT plant_id, report_date, v.version_number, v.source_file, v.modified_at, v.gen_revenue,
    p.source_file AS previous_file, p.gen_revenue AS previous_revenue,
    v.gen_revenue - p.gen_revenue AS revenue_change
FROM versions v JOIN versions p USING (plant_id, report_date)
WHERE p.version_number = v.version_number - 1 AND p.gen_revenue <> v.gen_revenue"""

MISSING_REPORT_DAYS = """
WITH days AS (
    SELECT plant_id, min(report_date)
        + CAST(unnest(range(max(report_date) - min(report_date))) AS INTEGER) AS report_date
    FROM daily_store GROUP BY plant_id),
missing AS (
    SELECT *, report_date
        - CAST(row_number() OVER (PARTITION BY plant_id ORDER BY report_date) AS INTEGER) AS run
    FROM days ANTI JOIN daily_store USING (plant_id, report_date))
SELECT plant_id, min(report_date) AS first_missing, max(report_date) AS last_missing,
    count(*) AS missing_days
FROM missing GROUP BY plant_id, run"""

SHADOW_SETTLEMENT = f"""
WITH {REVENUE}, {_HOURLY_OUTPUT}, {_HOURLY_PRICES},
hour_revenue AS (
    SELECT plant_id, date_trunc('hour', interval_start) AS local_hour, sum(amount) AS paid
    FROM revenue GROUP BY ALL HAVING paid IS NOT NULL)
SELECT plant_id, CAST(local_hour AS DATE) AS report_date, count(*) AS hours_compared,
    sum(paid) AS paid_revenue, sum(energy * lmp) AS expected_revenue,
    abs(paid_revenue - expected_revenue) > 1 + 0.02 * abs(expected_revenue) AS disputed
FROM plants JOIN hour_revenue USING (plant_id) JOIN hour_output USING (plant_id, local_hour)
JOIN hour_prices USING (local_hour)
WHERE location_code = node_code GROUP BY plant_id, report_date"""

MONTH_TO_DATE_REPORT = f"""
SELECT d.plant_id, d.report_date, count(*) AS days_reported,
    coalesce(sum(e.gen_revenue), 0) AS mtd_revenue, coalesce(sum(e.gen_mw), 0) AS mtd_mw,
    {safe_divide_sql("mtd_revenue", "mtd_mw")} AS mtd_realized, max(e.gen_mw_max) AS mtd_mw_max,
    min(e.lmp_min) AS mtd_lmp_min, max(e.lmp_max) AS mtd_lmp_max, avg(e.basis) AS mtd_basis
FROM daily_store d JOIN daily_store e ON e.plant_id = d.plant_id
    AND e.report_date BETWEEN {month("d.report_date")} AND d.report_date
GROUP BY d.plant_id, d.report_date"""

MONTHLY_FLEET_ROLLUP = f"""
WITH labelled AS (
    SELECT daily_store.*, coalesce(hub_code, 'unknown') AS hub,
        coalesce(technology, 'unknown') AS kind, unnest(['technology', 'hub', 'month']) AS grain
    FROM daily_store LEFT JOIN plants USING (plant_id))
SELECT grain, {month("report_date")} AS report_month,
    if(grain = 'month', '(All)', hub) AS hub_code,
    if(grain = 'technology', kind, '(All)') AS technology,
    count(DISTINCT plant_id) AS plant_count, count(*) AS plant_days,
    coalesce(sum(gen_revenue), 0) AS gen_revenue, coalesce(sum(gen_mw), 0) AS gen_mw,
    {safe_divide_sql("coalesce(sum(gen_revenue), 0)", "sum(gen_mw)")} AS lmp_realized,
    min(lmp_min) AS lmp_min, max(lmp_max) AS lmp_max
FROM labelled GROUP BY ALL"""

ROLLING_PLANT_PERFORMANCE = f"""
SELECT d.plant_id, d.report_date, count(e.gen_mw) AS metered_days,
    coalesce(sum(e.gen_revenue), 0) AS revenue_30d, coalesce(sum(e.gen_mw), 0) AS mw_30d,
    {safe_divide_sql("revenue_30d", "mw_30d")} AS realized_30d,
    {safe_divide_sql("mw_30d", "capacity_mw * 24 * metered_days")} AS capacity_factor
FROM daily_store d JOIN daily_store e ON e.plant_id = d.plant_id
    AND e.report_date BETWEEN d.report_date - 29 AND d.report_date
LEFT JOIN plants p ON p.plant_id = d.plant_id
GROUP BY d.plant_id, d.report_date, capacity_mw"""

TOP_REVENUE_DAYS = f"""
WITH totals AS (SELECT plant_id, sum(gen_revenue) AS earned FROM daily_store GROUP BY plant_id)
SELECT plant_id,
    row_number() OVER (PARTITION BY plant_id ORDER BY gen_revenue DESC, report_date) AS day_rank,
    report_date, gen_revenue, gen_mw, lmp_max,
    {safe_divide_sql("gen_revenue", "greatest(earned, 0)")} AS revenue_share
FROM daily_store JOIN totals USING (plant_id) WHERE gen_revenue IS NOT NULL QUALIFY day_rank <= 5"""

MONTHLY_CAPTURE_PRICE = f"""
WITH {_HOURLY_OUTPUT}, {_HOURLY_PRICES}
SELECT plant_id, {month("o.local_hour")} AS report_month, count(*) AS priced_hours,
    sum(energy) AS gen_mw, avg(hub.lmp) AS hub_mean,
    {safe_divide_sql("sum(energy * hub.lmp)", "sum(energy)")} AS hub_capture,
    {safe_divide_sql("sum(energy * node.lmp)", "sum(energy)")} AS node_capture
FROM plants JOIN hour_output o USING (plant_id)
JOIN hour_prices hub ON hub.location_code = hub_code AND hub.local_hour = o.local_hour
JOIN hour_prices node ON node.location_code = node_code AND node.local_hour = o.local_hour
GROUP BY ALL"""

OUTAGE_EPISODES = f"""
WITH {GENERATION},
readings AS (
    SELECT plant_id, interval_start, max(abs(metered_output)) = 0 AS is_idle
    FROM generation WHERE metered_output IS NOT NULL GROUP BY ALL),
ahead AS (
    SELECT *, min(interval_start) FILTER (NOT is_idle)
        OVER (PARTITION BY plant_id ORDER BY interval_start DESC) AS resumed_at
    FROM readings)
SELECT plant_id, min(interval_start) AS first_time, max(interval_start) AS last_time,
    count(*) AS readings, resumed_at
FROM ahead WHERE is_idle GROUP BY plant_id, resumed_at
HAVING last_time >= first_time + INTERVAL 16 HOUR"""

REPORT_WITH_GAS_PRICE = f"""
WITH {FRONT_CONTRACTS},
days AS (SELECT * FROM daily_store LEFT JOIN plants USING (plant_id))
SELECT plant_id, report_date, trade_date, strip, henry_hub, report_date - trade_date AS age_days,
    CASE WHEN henry_hub > 0 THEN lmp_realized / henry_hub END AS implied_heat_rate
FROM days ASOF LEFT JOIN fronts ON days.desk_id = fronts.desk_id AND report_date >= trade_date"""

FORWARD_REVENUE_OUTLOOK = f"""
WITH {LATEST_HOUSTON_CURVES}, {STRIP_HOURS},
usual AS (
    SELECT plant_id, avg(gen_mw) AS daily_mw, coalesce(avg(basis), 0) AS usual_basis
    FROM daily_store GROUP BY plant_id HAVING count(gen_mw) > 0)
SELECT plant_id, strip, trade_date, daily_mw * day(last_day(strip)) AS expected_mw,
    (on_peak * peak_hours + off_peak * off_peak_hours) / (peak_hours + off_peak_hours) + usual_basis
        AS expected_price,
    expected_mw * expected_price AS expected_revenue
FROM plants JOIN usual USING (plant_id) JOIN newest USING (desk_id) JOIN strip_hours USING (strip)
WHERE hub_code = 'HB_HOUSTON'"""

FORWARD_REVENUE_AT_RISK = f"""
WITH {LATEST_HOUSTON_CURVES}, {STRIP_HOURS},
positions AS (SELECT o.*, desk_id FROM ({FORWARD_REVENUE_OUTLOOK}) o JOIN plants USING (plant_id)),
blends AS (
    SELECT desk_id, trade_date, strip,
        (houston_hub_on_peak_rt * peak_hours + houston_hub_off_peak_rt * off_peak_hours)
            / (peak_hours + off_peak_hours) AS blend
    FROM power_store JOIN strip_hours USING (strip)),
dates AS (SELECT DISTINCT desk_id, trade_date FROM power_store),
steps AS (
    SELECT t.desk_id, t.trade_date AS today, max(p.trade_date) AS earlier
    FROM dates t JOIN dates p ON p.desk_id = t.desk_id AND p.trade_date < t.trade_date
    GROUP BY ALL),
losses AS (
    SELECT s.desk_id, today, sum(expected_mw * coalesce(a.blend - b.blend, 0)) AS loss
    FROM steps s JOIN positions p USING (desk_id)
    LEFT JOIN blends a ON (a.desk_id, a.strip, a.trade_date) = (s.desk_id, p.strip, earlier)
    LEFT JOIN blends b ON (b.desk_id, b.strip, b.trade_date) = (s.desk_id, p.strip, today)
    GROUP BY ALL),
tails AS (
    SELECT desk_id, count(*) AS scenarios,
        list(loss ORDER BY loss DESC)[:(count(*) + 19) // 20] AS worst
    FROM losses GROUP BY desk_id)
SELECT desk_id, count(DISTINCT plant_id) AS plant_count, scenarios,
    sum(expected_revenue) AS expected_revenue, worst[-1] AS value_at_risk,
    list_avg(worst) AS expected_shortfall
FROM positions JOIN tails USING (desk_id) GROUP BY desk_id, scenarios, worst"""
