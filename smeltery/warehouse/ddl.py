"""Helpers for building DDL fragments with safely quoted identifiers and literals."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import StructField, StructType


def identifier(name: str) -> str:
    """Quote a catalog, namespace, table or column name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns(fields: Iterable[StructField]) -> str:
    """Format fields as a comma-separated list of column names and types."""
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def equals(column: str, value: object) -> str:
    """Build an equality predicate, which can also be used as a partition spec."""
    return f"{identifier(column)} = {string_literal(str(value))}"


def table_definition(
    schema: StructType,
    provider: str,
    partition_by: str | None,
    properties: Mapping[str, str],
) -> str:
    """Build the clauses that follow the table name in ``CREATE TABLE``."""
    partitioning = (
        f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
    )
    props_sql = ", ".join(
        f"{string_literal(key)} = {string_literal(value)}"
        for key, value in properties.items()
    )
    return f"({columns(schema)}) USING {provider} {partitioning} TBLPROPERTIES ({props_sql})"
