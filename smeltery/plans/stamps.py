"""Fingerprints for detecting new or changed loads, so that jobs can skip unchanged ones."""

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64


def row_fingerprint(df: DataFrame) -> Column:
    """Return a per-row hash whose sum changes when rows are inserted, deleted or updated.

    Hashes the source file metadata when available, which avoids reading any data columns.
    Otherwise hashes the row's content.
    """
    return xxhash64(*(_source_file_columns(df) or [to_json(struct("*"))])).cast(
        "decimal(20,0)"
    )


def fingerprint_loads(df: DataFrame) -> dict[date, str]:
    """Return the sum of `row_fingerprint` for each load, keyed by ingestion date."""
    fingerprints_df = df.groupBy("ingestion_date").agg(
        F.sum(row_fingerprint(df)).cast("string")
    )
    return dict(fingerprints_df.collect())


def _source_file_columns(df: DataFrame) -> list[Column]:
    """Return the source file metadata columns, if any, from Spark or a format such as Iceberg."""
    for name, fields in (
        ("_metadata", ("file_path", "file_modification_time")),
        ("_file", ()),
    ):
        try:
            column = df.metadataColumn(name)
        except AnalysisException:
            continue
        return [column[field] for field in fields] or [column]
    return []
