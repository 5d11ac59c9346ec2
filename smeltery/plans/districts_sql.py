"""DuckDB SQL equivalents of the jobs in `districts`."""

from smeltery.plans.changes_sql import RESOLVE_SUCCESSOR_IDS_SQL
from smeltery.plans.register_sql import SILVER_DISTRICTS, records, silver

GOLD_DISTRICTS_BY_STATE_SQL = f"""
WITH districts AS (
    SELECT * FROM {SILVER_DISTRICTS} WHERE distrito_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY distrito_id ORDER BY population DESC NULLS LAST,
                               area_km2 DESC NULLS LAST, municipio_id DESC NULLS LAST) = 1)
SELECT state, count(DISTINCT municipio_id) AS municipality_count,
       count(distrito_id) AS district_count, coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(area_km2), 0)::DECIMAL(22, 2) AS area_km2
FROM {records("municipios_raw")} LEFT JOIN districts USING (municipio_id)
WHERE municipio_id <> 9999999 GROUP BY state"""

ORPHAN_DISTRICTS_SQL = f"""
WITH archived AS (
    SELECT municipio_id, max(ingestion_date) AS latest FROM {silver("municipios_loads")} GROUP BY 1)
SELECT DISTINCT distrito_id, municipio_id,
       CASE WHEN municipio_id IS NULL THEN 'no_parent_id'
            WHEN municipio_id = 9999999 THEN 'placeholder'
            WHEN latest IS NOT NULL THEN 'no_longer_delivered' ELSE 'never_seen' END AS reason,
       if(reason = 'no_longer_delivered', latest, NULL) AS last_seen
FROM {SILVER_DISTRICTS} LEFT JOIN archived USING (municipio_id)
WHERE distrito_id IS NOT NULL
  AND (municipio_id IS NULL OR municipio_id = 9999999
       OR municipio_id NOT IN (SELECT municipio_id FROM {records("municipios_raw")}))"""

REPARENT_DISTRICTS_SQL = f"""
SELECT DISTINCT distrito_id, municipio_id, outcome, current_id AS new_municipio_id
FROM {SILVER_DISTRICTS} JOIN ({RESOLVE_SUCCESSOR_IDS_SQL}) USING (municipio_id)
WHERE distrito_id IS NOT NULL AND municipio_id <> 9999999"""
