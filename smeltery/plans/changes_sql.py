"""DuckDB SQL equivalents of the jobs in `changes`."""

from smeltery.plans.register_sql import LATEST_CHANGES, VALID_CHANGES, records

_MERGE_CTES = f"""
starting AS {records("municipios_raw")},
deciding AS {LATEST_CHANGES},
merged AS (
    SELECT municipio_id, municipio_name, state, region, change_id FROM deciding WHERE op <> 'D'
    UNION ALL
    SELECT municipio_id, municipio_name, state, region, NULL
    FROM starting ANTI JOIN deciding USING (municipio_id))"""

CDC_MERGE_SILVER_SQL = f"WITH {_MERGE_CTES} SELECT * FROM merged"

CDC_UPDATE_GOLD_SQL = f"""
WITH {_MERGE_CTES}
SELECT coalesce(a.state, b.state) AS state, count(a.municipio_id) AS count_before,
       count(*) FILTER (a.municipio_id IS NULL) AS arrivals,
       count(*) FILTER (b.municipio_id IS NULL) AS departures,
       count(b.municipio_id) AS municipality_count
FROM starting a
FULL JOIN merged b ON a.municipio_id = b.municipio_id AND a.state IS NOT DISTINCT FROM b.state
GROUP BY 1"""

CDC_VERSION_HISTORY_SQL = f"""
WITH turns AS (
    SELECT * FROM {VALID_CHANGES}
    WINDOW id AS (PARTITION BY municipio_id ORDER BY changed_at, change_id)
    QUALIFY op = 'D' OR coalesce(lag(op) OVER id, 'D') = 'D'
         OR municipio_name IS DISTINCT FROM lag(municipio_name) OVER id
         OR state IS DISTINCT FROM lag(state) OVER id)
SELECT municipio_id, (count(*) FILTER (op <> 'D') OVER turn)::INTEGER AS version_no,
       municipio_name, state, changed_at AS valid_from, lead(changed_at) OVER turn AS valid_to
FROM turns
WINDOW turn AS (PARTITION BY municipio_id ORDER BY changed_at, change_id)
QUALIFY op <> 'D'"""

CDC_GOLD_AT_MONTH_ENDS_SQL = f"""
WITH changes AS {VALID_CHANGES},
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH))) AS month_end
    FROM changes),
events AS (
    SELECT municipio_id, state, op, changed_at, change_id FROM changes
    UNION ALL
    SELECT municipio_id, state, 'I', TIMESTAMP '0001-01-01', 0 FROM {records("municipios_raw")}),
standing AS (
    SELECT * FROM months JOIN events ON changed_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, municipio_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT month_end, state, count(*) AS municipality_count
FROM standing WHERE op <> 'D' GROUP BY ALL"""

CDC_SEQUENCE_AUDIT_SQL = f"""
WITH delivered AS (SELECT municipio_id FROM {records("municipios_raw")}),
judged AS (
    SELECT *, coalesce(lag(op) OVER id <> 'D', municipio_id IN (FROM delivered)) AS held,
           min(published_at) OVER (id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_sent
    FROM {VALID_CHANGES}
    WINDOW id AS (PARTITION BY municipio_id ORDER BY changed_at, change_id))
SELECT change_id, finding, municipio_id FROM (
    SELECT *, 'insert_of_existing' AS finding FROM judged WHERE op = 'I' AND held
    UNION ALL SELECT *, 'update_of_missing' FROM judged WHERE op = 'U' AND NOT held
    UNION ALL SELECT *, 'delete_of_missing' FROM judged WHERE op = 'D' AND NOT held
    UNION ALL SELECT *, 'out_of_order' FROM judged WHERE next_sent < published_at)"""

RESOLVE_SUCCESSOR_IDS_SQL = f"""
WITH RECURSIVE retired AS (SELECT municipio_id, successor_id FROM {LATEST_CHANGES} WHERE op = 'D'),
ending(municipio_id, current_id, steps) AS (
    SELECT municipio_id, successor_id, 1 FROM retired
    WHERE successor_id IS NULL OR successor_id NOT IN (SELECT municipio_id FROM retired)
    UNION ALL
    SELECT retired.municipio_id, current_id, steps + 1
    FROM retired JOIN ending ON successor_id = ending.municipio_id)
SELECT municipio_id,
       CASE WHEN steps IS NULL THEN 'cycle' WHEN current_id IS NULL THEN 'ended'
            ELSE 'resolved' END AS outcome,
       current_id, if(current_id IS NULL, NULL, steps) AS hops
FROM retired LEFT JOIN ending USING (municipio_id)"""
