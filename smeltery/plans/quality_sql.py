"""DuckDB reference queries for the jobs in `quality`."""

from smeltery.plans.register_sql import (
    parse_area,
    cleaned_subquery,
    day,
    to_integer,
    silver,
)

_WITH_RAW_TEXT = (
    "(SELECT *, municipio_name AS raw_name, state AS raw_state FROM municipios_raw)"
)

SILVER_QUARANTINE_SQL = f"""
WITH checked AS (
    SELECT *, count(DISTINCT (municipio_name, state)) OVER (PARTITION BY municipio_id) AS variants
    FROM {cleaned_subquery(_WITH_RAW_TEXT)})
SELECT raw_id AS municipio_id, raw_name AS municipio_name, raw_state AS state,
       concat_ws(',',
           CASE WHEN raw_id IS NULL THEN 'missing_id' END,
           CASE WHEN raw_id IS NOT NULL AND c.municipio_id IS NULL THEN 'bad_id' END,
           CASE WHEN c.municipio_id = 9999999 THEN 'placeholder_id' END,
           CASE WHEN coalesce(c.municipio_name, '') = '' THEN 'missing_name' END,
           CASE WHEN region = 'UNKNOWN' THEN 'unknown_state' END,
           CASE WHEN c.municipio_id <> 9999999 AND variants > 1 THEN 'conflicting_id' END
       ) AS reasons
FROM checked c WHERE reasons <> ''"""

QUALITY_REPORT_BY_LOAD_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ingestion_date, municipio_id) AS copy_no
    FROM {cleaned_subquery("municipios_loads")}),
loads AS (
    SELECT ingestion_date, count(*) AS checked_rows,
           count(*) FILTER (raw_id IS NULL) AS missing_id,
           count(raw_id) FILTER (municipio_id IS NULL) AS bad_id,
           count(*) FILTER (municipio_id = 9999999) AS placeholder_id,
           count(*) FILTER (coalesce(municipio_name, '') = '') AS missing_name,
           count(*) FILTER (region = 'UNKNOWN') AS unknown_state,
           count(*) FILTER (municipio_id <> 9999999 AND copy_no > 1) AS repeated_id
    FROM numbered GROUP BY ingestion_date)
SELECT ingestion_date, rule_name, checked_rows, failed_rows,
       failed_rows / checked_rows AS failed_share
FROM loads UNPIVOT (failed_rows FOR rule_name IN (
    missing_id, bad_id, placeholder_id, missing_name, unknown_state, repeated_id))"""

COLUMN_PROFILE_SQL = """
WITH cells AS (
    SELECT *, count(cell) OVER (PARTITION BY ingestion_date, column_name, cell) AS copies
    FROM municipios_loads
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (municipio_id, municipio_name, state)))
SELECT ingestion_date, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
       count(DISTINCT cell) AS distinct_values,
       min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_rows
FROM cells GROUP BY ingestion_date, column_name"""

CONVERSION_LOSSES_SQL = rf"""
WITH districts AS (FROM distritos_raw WHERE distrito_id IS NOT NULL),
lost(dataset, column_name, cell) AS (
    SELECT 'municipios', 'municipio_id', municipio_id
    FROM municipios_raw WHERE {to_integer("municipio_id")} IS NULL
    UNION ALL SELECT 'distritos', 'distrito_id', distrito_id
    FROM districts WHERE {to_integer("distrito_id", "BIGINT")} IS NULL
    UNION ALL SELECT 'distritos', 'municipio_id', municipio_id
    FROM districts WHERE {to_integer("municipio_id")} IS NULL
    UNION ALL SELECT 'distritos', 'population', population
    FROM districts WHERE {to_integer("population")} IS NULL
    UNION ALL SELECT 'distritos', 'area_km2', area_km2
    FROM districts WHERE {parse_area("area_km2")} IS NULL
    UNION ALL SELECT 'distritos', 'created_on', created_on
    FROM districts WHERE {day("created_on")} IS NULL)
SELECT dataset, column_name,
       regexp_replace(regexp_replace(trim(cell, ' '), '\pL+', 'a', 'g'), '\d+', '9', 'g') AS shape,
       count(*) AS row_count, min(trim(cell, ' ')) AS example
FROM lost WHERE cell IS NOT NULL GROUP BY ALL"""

CONFLICTING_IDS_SQL = f"""
SELECT ingestion_date, municipio_id, count(*) AS row_count,
       count(DISTINCT [municipio_name, state]) AS record_variants,
       count(DISTINCT [municipio_name]) AS name_variants, count(DISTINCT [state]) AS state_variants
FROM {silver("municipios_loads")} WHERE municipio_id IS NOT NULL
GROUP BY ingestion_date, municipio_id HAVING record_variants > 1"""

LAYER_RECONCILIATION_SQL = f"""
SELECT state, count(*) AS bronze_rows, count(*) - count(raw_id) AS dropped_rows,
       count(raw_id) AS silver_rows, count(raw_id) - count(municipio_id) AS untyped_rows,
       count(raw_id) AS gold_count, true AS balanced
FROM {cleaned_subquery("municipios_loads")} GROUP BY state"""
