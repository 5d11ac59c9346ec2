"""DuckDB SQL equivalents of the jobs in `gates`."""

from smeltery.plans.register_sql import LOADS, cleaned_subquery

SILVER_STRICT_SQL = f"""
WITH loads AS (
    SELECT ingestion_date, count(raw_id) AS with_id,
           count(raw_id) FILTER (municipio_id IS NULL OR contains(raw_id, '.')) AS bad_ids
    FROM {cleaned_subquery("municipios_loads")} GROUP BY ingestion_date)
SELECT ingestion_date, if(bad_ids > 0, 'failed', 'succeeded') AS status, bad_ids,
       if(bad_ids > 0, 0, with_id) AS rows_written,
       max(ingestion_date) FILTER (bad_ids = 0) OVER (ORDER BY ingestion_date) AS silver_date
FROM loads"""

QUALITY_GATE_PUBLISH_SQL = f"""
WITH RECURSIVE loads AS (
    SELECT load_no, ingestion_date, count(*) AS row_count,
           count(*) FILTER (municipio_id IS NULL OR region = 'UNKNOWN') AS faulty_rows
    FROM {cleaned_subquery("municipios_loads")} JOIN {LOADS} USING (ingestion_date) GROUP BY ALL),
gate(load_no, verdict, served_rows, published_date) AS (
    SELECT 0::BIGINT, '', 0::BIGINT, NULL::DATE
    UNION ALL
    SELECT loads.load_no,
           CASE WHEN 10 * faulty_rows > row_count THEN 'too_many_faults'
                WHEN 10 * row_count < 9 * served_rows THEN 'too_few_rows'
                ELSE 'accepted' END AS outcome,
           if(outcome = 'accepted', row_count, served_rows),
           if(outcome = 'accepted', ingestion_date, published_date)
    FROM gate JOIN loads ON loads.load_no = gate.load_no + 1)
SELECT ingestion_date, row_count, faulty_rows, verdict, published_date
FROM loads JOIN gate USING (load_no)"""
