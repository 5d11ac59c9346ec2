"""DuckDB SQL equivalent of the job in `incremental`, whose result matches a full refresh."""

from smeltery.plans.register_sql import gold

REFRESH_NEW_LOADS_SQL = gold("municipios_loads")
