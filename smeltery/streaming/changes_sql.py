"""DuckDB SQL for the expected output of the `changes` streams once all input is processed."""

from smeltery.plans.register_sql import LATEST_CHANGES, VALID_CHANGES

STREAM_CHANGE_LOG_SQL = f"SELECT * EXCLUDE (region) FROM {VALID_CHANGES}"

STREAM_CDC_UPSERT_SQL = f"""
SELECT municipio_id, municipio_name, state, region, change_id, changed_at
FROM {LATEST_CHANGES} WHERE op <> 'D'"""

STREAM_DAILY_CHANGE_COUNTS_SQL = f"""
SELECT changed_at::DATE AS change_date, region, count(*) FILTER (op = 'I') AS inserts,
       count(*) FILTER (op = 'U') AS updates, count(*) FILTER (op = 'D') AS deletes,
       count(*) FILTER (published_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM {VALID_CHANGES} GROUP BY ALL"""
