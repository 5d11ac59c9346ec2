"""DuckDB reference queries for the jobs in `refresh`."""

from smeltery.plans.register_sql import FEED_BRONZE, SILVER_DISTRICTS, gold, silver

BRONZE_INGEST_SQL = f"SELECT * EXCLUDE (file_id) FROM {FEED_BRONZE}"

SILVER_CLEAN_SQL = f"SELECT * FROM {silver('municipios_loads')}"

GOLD_BY_STATE_SQL = gold("municipios_loads")

REFRESH_FEED_TO_GOLD_SQL = gold(FEED_BRONZE)

DISTRICTS_REFRESH_SQL = f"SELECT * FROM {SILVER_DISTRICTS}"
