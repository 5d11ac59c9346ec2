"""DuckDB SQL equivalents of the jobs in `history`."""

from smeltery.plans.register_sql import LOADS, records, silver

_LOAD_RECORDS_CTES = f"""
loads AS {LOADS},
records AS (
    SELECT * FROM {records("municipios_loads", "municipio_id, ingestion_date")}
    JOIN loads USING (ingestion_date))"""

SILVER_LATEST_RECORDS_SQL = f"""
SELECT municipio_id, municipio_name, state, region, min(ingestion_date) OVER id AS first_seen,
       max(ingestion_date) OVER id AS last_seen, count(*) OVER id AS row_count
FROM {silver("municipios_loads")} WHERE municipio_id IS NOT NULL
WINDOW id AS (PARTITION BY municipio_id)
QUALIFY row_number() OVER (
    id ORDER BY ingestion_date DESC, municipio_name NULLS LAST, state NULLS LAST) = 1"""

LOAD_DIFF_SQL = f"""
WITH {_LOAD_RECORDS_CTES}
SELECT loads.ingestion_date, coalesce(a.municipio_id, b.municipio_id) AS municipio_id,
       CASE WHEN a.load_no IS NULL THEN 'I' WHEN b.load_no IS NULL THEN 'D' ELSE 'U' END AS op,
       a.municipio_name AS old_name, a.state AS old_state,
       b.municipio_name AS new_name, b.state AS new_state
FROM records a
FULL JOIN records b ON a.municipio_id = b.municipio_id AND a.load_no + 1 = b.load_no
JOIN loads ON loads.load_no = coalesce(b.load_no, a.load_no + 1) AND loads.load_no > 1
WHERE op <> 'U' OR old_name IS DISTINCT FROM new_name OR old_state IS DISTINCT FROM new_state"""

LOAD_VERSION_HISTORY_SQL = f"""
WITH {_LOAD_RECORDS_CTES},
runs AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY municipio_id, municipio_name, state ORDER BY load_no) AS run
    FROM records),
versions AS (
    SELECT municipio_id, municipio_name, state, run, min(ingestion_date) AS valid_from,
           max(load_no) AS last_load, count(*)::INTEGER AS load_count
    FROM runs GROUP BY ALL)
SELECT municipio_id, valid_from, ingestion_date AS valid_to, municipio_name, state, load_count
FROM versions LEFT JOIN loads ON load_no = last_load + 1"""
