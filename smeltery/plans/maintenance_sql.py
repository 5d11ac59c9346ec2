"""DuckDB SQL equivalents of the jobs in `maintenance`."""

from smeltery.plans.register_sql import LOADS, silver

RELOAD_ONE_DATE_SQL = f"""
WITH latest AS (SELECT max(ingestion_date) AS latest_date FROM municipios_loads),
stored AS (
    SELECT ingestion_date, region, municipio_id FROM {silver("municipios_loads")}
    WHERE ingestion_date < (SELECT latest_date FROM latest)
    UNION ALL
    SELECT (SELECT latest_date FROM latest), region, municipio_id FROM {silver("municipios_raw")})
SELECT ingestion_date, region, count(*) AS row_count, count(DISTINCT municipio_id) AS distinct_ids
FROM stored WHERE ingestion_date IS NOT NULL GROUP BY ALL"""

ROLLBACK_LOAD_SQL = f"""
WITH versions AS (
    SELECT load_no::INTEGER AS version_no, 'replace' AS operation, ingestion_date,
           count(region) AS row_count, count(*) FILTER (region = 'UNKNOWN') AS unknown_region_rows
    FROM {LOADS} LEFT JOIN {silver("municipios_loads")} USING (ingestion_date) GROUP BY ALL)
SELECT * FROM versions
UNION ALL
SELECT * REPLACE (version_no + 2 AS version_no, 'rollback' AS operation) FROM versions v
WHERE v.version_no = (SELECT count(*) - 1 FROM versions)"""
