"""DuckDB SQL equivalents of the jobs in `steps`."""

from smeltery.plans.register_sql import (
    SPLIT_LINES,
    gold,
    to_integer,
    region,
    silver,
    standardize,
)

SCAN_DELIMITED_SQL = f"""
SELECT fields[1] AS municipio_id, fields[2] AS municipio_name, fields[3] AS state
FROM {SPLIT_LINES} WHERE is_record"""

SCAN_TABLE_SQL = "SELECT * FROM municipios_loads"

SINK_CREATE_SQL = "SELECT * FROM municipios_raw"

SINK_REPLACE_SQL = "SELECT * FROM municipios_raw"

PROJECT_COLUMNS_SQL = f"""
SELECT municipio_id AS raw_id, municipio_name, {standardize("r.state")} AS state,
       length(municipio_name)::INTEGER AS name_length
FROM municipios_raw r"""

REQUIRE_NOT_NULL_SQL = "SELECT * FROM municipios_raw WHERE municipio_id IS NOT NULL"

CLASSIFY_REGION_SQL = f"""
SELECT municipio_id, municipio_name, {standardize("r.state")} AS state,
       {region(standardize("r.state"))} AS region
FROM municipios_raw r"""

TRIM_COLUMNS_SQL = """
SELECT trim(municipio_id, ' ') AS municipio_id, trim(municipio_name, ' ') AS municipio_name,
       trim(state, ' ') AS state
FROM municipios_raw"""

STANDARDIZE_TEXT_SQL = f"""
SELECT municipio_id, {standardize("municipio_name")} AS municipio_name, {standardize("state")} AS state
FROM municipios_raw"""

CAST_LENIENT_SQL = f"""
SELECT r.municipio_id AS raw_id, {to_integer("r.municipio_id")} AS municipio_id
FROM municipios_raw r"""

STAMP_INGESTION_DATE_SQL = (
    "SELECT *, DATE '2024-01-15' AS ingestion_date FROM municipios_raw"
)

COUNT_BY_GROUP_SQL = f"""
SELECT state, count(*) AS municipality_count FROM {silver("municipios_raw")} GROUP BY state"""

LATEST_BY_GROUP_SQL = f"""
SELECT region, state, count(*) AS row_count, max(ingestion_date) AS last_seen
FROM {silver("municipios_loads")} GROUP BY region, state"""

SORT_SUMMARY_SQL = gold("municipios_loads")

ROWS_WRITTEN_SQL = f"""
WITH silver AS {silver("municipios_raw")}
SELECT 'bronze' AS layer, count(*) AS rows_written FROM municipios_raw
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM (SELECT DISTINCT state FROM silver)"""
