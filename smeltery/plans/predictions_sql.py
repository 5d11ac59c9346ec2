"""DuckDB SQL equivalent of the volume forecast, the only `predictions` job with an exact answer."""

from smeltery.plans.register_sql import LOADS, silver

FORECAST_LOAD_VOLUME_SQL = f"""
WITH loads AS (
    SELECT ingestion_date, ingestion_date - max(ingestion_date) OVER () AS days FROM {LOADS}),
placed AS (SELECT * FROM {silver("municipios_loads")} WHERE region <> 'UNKNOWN'),
counts AS (
    SELECT state, days, count(region) AS n
    FROM (SELECT DISTINCT state FROM placed) JOIN loads ON (SELECT count(*) FROM loads) >= 3
    LEFT JOIN placed USING (state, ingestion_date) GROUP BY ALL)
SELECT state, max(n) FILTER (days = 0) AS actual_rows,
       greatest(regr_intercept(n, days) FILTER (days < 0), 1) AS expected_rows,
       actual_rows / expected_rows AS volume_ratio,
       round(volume_ratio, 6) NOT BETWEEN 0.8 AND 1.25 AS is_unusual
FROM counts GROUP BY state"""
