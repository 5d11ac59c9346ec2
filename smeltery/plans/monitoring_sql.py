"""DuckDB SQL equivalent of the drift job in `monitoring`."""

from smeltery.plans.register_sql import LOADS, region, standardize

DISTRIBUTION_DRIFT_BY_LOAD_SQL = f"""
WITH traits AS (
    SELECT load_no,
           if({region(standardize("state"))} = 'UNKNOWN' AND state IS NOT NULL,
              'UNKNOWN', {standardize("state")}) AS known_state,
           if(length(municipio_id) < 16, length(municipio_id),
              -length(bin(length(municipio_id))))::VARCHAR AS id_length,
           length(bin(length(municipio_name)))::VARCHAR AS name_length,
           (length(municipio_name) = strlen(municipio_name))::VARCHAR AS name_is_ascii,
           (municipio_name <> trim(municipio_name, ' '))::VARCHAR AS name_is_padded
    FROM municipios_loads JOIN {LOADS} USING (ingestion_date)),
bins AS (
    SELECT later.ingestion_date, trait,
           count(*) FILTER (seen.load_no = later.load_no)::DOUBLE + 0.5 AS rows_now,
           count(*) FILTER (seen.load_no < later.load_no)::DOUBLE + 0.5 AS rows_before
    FROM traits UNPIVOT INCLUDE NULLS (bin FOR trait IN (COLUMNS(* EXCLUDE load_no))) seen
    JOIN {LOADS} later ON later.load_no > 1 AND later.load_no - seen.load_no IN (0, 1)
    GROUP BY later.ingestion_date, trait, bin),
shares AS (
    SELECT ingestion_date, trait, rows_now / sum(rows_now) OVER whole AS now,
           rows_before / sum(rows_before) OVER whole AS earlier
    FROM bins WINDOW whole AS (PARTITION BY ingestion_date, trait))
SELECT ingestion_date, trait, sum((now - earlier) * ln(now / earlier)) AS stability_index,
       stability_index >= 0.1 AS has_drifted
FROM shares GROUP BY ingestion_date, trait"""
