"""Helpers for building input and comparing results."""

from collections import Counter
from contextlib import redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.jobs import JOBS
from smeltery.reporting import create_report_df
from smeltery.sources.inputs import INPUT_SCHEMAS, input_path

INJECTED_FAILURE_MESSAGE = "this write breaks on purpose"


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return create_report_df(spark, list(rows), INPUT_SCHEMAS.get(schema, schema))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def evaluate(spark, column_fn, values) -> list:
    """Apply a Column-to-Column function to each string and return the results in input order."""
    df = make_df(spark, "text string", [(value,) for value in values]).repartition(1)
    results = dict(df.select("text", column_fn(col("text"))).collect())
    return [results[value] for value in values]


def append_failing_row(rows: DataFrame) -> DataFrame:
    """Append a row that fails the job when it is evaluated."""
    error_columns = [
        raise_error(INJECTED_FAILURE_MESSAGE).cast(field.dataType)
        for field in rows.schema
    ]
    return rows.union(
        rows.sparkSession.range(1, numPartitions=1).select(*error_columns)
    )


def write_parquet(path, table: str, rows) -> None:
    """Write tuples as a Parquet file with the schema of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables) -> str:
    """Write all input tables to a folder. Tables not provided are written empty."""
    for name in INPUT_SCHEMAS:
        write_parquet(input_path(folder, name), name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read an input table as tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(input_path(data_dir, table)).to_pylist()
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_reference_sql(job_name: str) -> str | None:
    """Return the ``<JOB>_SQL`` constant from the job's sibling ``_sql`` module, if it exists."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), f"{job_name.upper()}_SQL", None
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the SQL result's columns and rows, ignoring row order."""

    def sort_rows(rows) -> list[tuple]:
        return sorted(
            rows, key=lambda row: [repr(x) for x in row if not isinstance(x, float)]
        )

    def with_float_tolerance(row) -> tuple:
        return tuple(
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row
        )

    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert sort_rows(map(tuple, result_df.collect())) == list(
        map(with_float_tolerance, sort_rows(expected))
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def local_path(uri: str) -> Path:
    """Convert a URI reported by Spark to a local filesystem path."""
    return Path(unquote(urlparse(uri).path))


def list_data_files(warehouse, table: str) -> set[Path]:
    """Return all of a table's Parquet files on disk, including unreferenced ones."""
    return set(local_path(warehouse.home(table).path).rglob("*.parquet"))


def list_table_names(warehouse, namespace: str) -> set[str]:
    """Return the names of the non-temporary tables in a namespace."""
    tables_df = warehouse.spark.sql(f"SHOW TABLES IN {warehouse.qualified(namespace)}")
    return {row.tableName for row in tables_df.collect() if not row.isTemporary}
