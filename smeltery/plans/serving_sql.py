"""DuckDB SQL equivalents of the jobs in `serving`."""

from smeltery.plans.register_sql import LOADS, silver

CLASSIFY_BY_RULES_SQL = f"""
WITH matched AS (
    SELECT *, (SELECT min(rule_id) FROM zone_rules WHERE list_contains(states, s.state)) AS rule_id
    FROM {silver("municipios_raw")} s)
SELECT municipio_id, municipio_name, state, coalesce(zone, 'UNKNOWN') AS zone, rule_id
FROM matched LEFT JOIN zone_rules USING (rule_id)"""

EXPORT_SORTED_SILVER_SQL = f"""
SELECT row_number() OVER (ORDER BY ingestion_date DESC, state NULLS FIRST,
                          municipio_name NULLS FIRST, municipio_id NULLS FIRST) AS row_no, *
FROM {silver("municipios_loads")}"""

GOLD_REGION_ROLLUP_SQL = f"""
WITH silver AS {silver("municipios_raw")}
SELECT 'state' AS rollup_level, region, state, count(*) AS municipality_count,
       count(DISTINCT municipio_id) AS distinct_ids,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS parent_share
FROM silver GROUP BY region, state
UNION ALL
SELECT 'region', region, NULL, count(*), count(DISTINCT municipio_id),
       count(*) / sum(count(*)) OVER ()
FROM silver GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT municipio_id), 1
FROM silver HAVING count(*) > 0"""

GOLD_BACKFILL_BY_LOAD_SQL = f"""
WITH loads AS {LOADS},
counts AS (
    SELECT load_no, state, count(*) AS n
    FROM {silver("municipios_loads")} JOIN loads USING (ingestion_date) GROUP BY ALL),
paired AS (
    SELECT coalesce(a.load_no, b.load_no + 1) AS load_no, coalesce(a.state, b.state) AS state,
           coalesce(a.n, 0) AS municipality_count, coalesce(b.n, 0) AS earlier
    FROM counts a FULL JOIN counts b
      ON a.load_no = b.load_no + 1 AND a.state IS NOT DISTINCT FROM b.state)
SELECT ingestion_date, state, municipality_count, if(load_no > 1, earlier, NULL) AS previous_count,
       row_number() OVER (PARTITION BY load_no
                          ORDER BY municipality_count DESC, state NULLS FIRST)::INT AS state_rank
FROM paired JOIN loads USING (load_no)"""
