"""DuckDB SQL for the expected output of the `layers` streams once all input is processed."""

from smeltery.plans.register_sql import FEED_BRONZE, gold

STREAM_BRONZE_INGEST_SQL = f"""
SELECT file_id, municipio_id, municipio_name, state,
       coalesce(delivered_at::DATE, b.ingestion_date) AS ingestion_date
FROM {FEED_BRONZE} b LEFT JOIN feed_files USING (file_id)"""

STREAM_LAYERS_TO_GOLD_SQL = gold("municipios_loads")
