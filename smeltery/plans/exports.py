"""Ingest landed export files incrementally into bronze, and consolidate them into a typed table."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.casts import convert, iso_date
from smeltery.functions.text import REPLACEMENT_CHARACTER
from smeltery.operators.skew import lookup_join
from smeltery.plans.register import (
    clean_rows,
    has_known_state,
    has_usable_id,
    with_region,
)
from smeltery.plans.schemas import (
    EXPORT_ORDER,
    ORIGIN_COLUMNS,
    read_export_records,
    header_name,
    list_columns,
    stored_fields,
)
from smeltery.reporting import create_report_df
from smeltery.sources.exports import field, read_records
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize
from smeltery.warehouse import Warehouse, ddl, scratch_warehouse

log = logging.getLogger(__name__)

CONSOLIDATED_EXPORTS = "silver.municipios_from_exports"

_EXPORT, _RECORD, _RUN = ORIGIN_COLUMNS
_LEDGER_SCHEMA = f"export_id bigint, {_RUN} int"


@dataclass(frozen=True)
class AppendRun:
    """Summary of the files, rows and columns added by one `append_new_files` run."""

    run_no: int
    files: int
    rows: int
    columns: tuple[str, ...]


def append_new_files(
    warehouse: Warehouse, table: str, landed_files: DataFrame
) -> AppendRun:
    """Append records from unprocessed files to a table of raw strings, adding any new columns.

    Each run writes its own partition, so existing rows are never rewritten. A ledger table tracks
    the files of each run and is written last: a run that fails before then is retried with the same
    run number and overwrites its partial output. Only new files are parsed.
    """
    spark = warehouse.spark
    ledger_table = f"{table}_files"
    columns_ddl = ", ".join(f"{name} string" for name in MUNICIPIOS.columns)
    schema_ddl = f"{_EXPORT} bigint, {_RECORD} bigint, {columns_ddl}, {_RUN} int"
    warehouse.create_if_missing(table, StructType.fromDDL(schema_ddl), _RUN)
    warehouse.create_if_missing(ledger_table, StructType.fromDDL(_LEDGER_SCHEMA), _RUN)
    ledger_df = warehouse.read(ledger_table)
    run_no = (ledger_df.agg(F.max(_RUN)).first()[0] or 0) + 1
    pending_ids = landed_files.select("export_id").join(ledger_df, "export_id", "anti")
    new_exports = materialize(pending_ids.withColumn(_RUN, lit(run_no)))

    # There is one row per export, so the join has no hot keys.
    files = lookup_join(
        landed_files,
        new_exports.rows,
        ["export_id"],
        table_rows=new_exports.count,
        hot=(),
    )
    files = files.where(isnotnull(_RUN))
    lineage_columns = [
        col("export_id").alias(_EXPORT),
        col("record_no").cast("bigint").alias(_RECORD),
    ]
    records = read_records(files).where(col("record_no") > 0)
    bronze = records.select(*lineage_columns, _RUN, *stored_fields(list_columns(files)))
    existing_columns = set(warehouse.read(table).columns)
    rows_written = warehouse.replace_partitions(
        warehouse.widen(table, bronze), table, _RUN, [run_no]
    )

    # A sentinel row with a null export_id records the run number even if there are no new files.
    ledger_entries = new_exports.rows.union(
        create_report_df(spark, [(None, run_no)], _LEDGER_SCHEMA)
    )
    warehouse.replace_partitions(ledger_entries, ledger_table, _RUN, [run_no])
    new_exports.folder.remove()
    added_columns = tuple(
        header_name(name) for name in bronze.columns if name not in existing_columns
    )
    run = AppendRun(run_no, new_exports.count, rows_written, added_columns)
    log.info("table=%s run=%d files=%d rows=%d columns_added=%s", table, *astuple(run))
    return run


def read_stored_cells(warehouse: Warehouse, table: str) -> DataFrame:
    """Unpivot a table written by `append_new_files` into trimmed, non-null cells with lineage."""
    bronze = warehouse.read(table)
    data_columns = [name for name in bronze.columns if name not in ORIGIN_COLUMNS]
    cells = posexplode(array(*map(ddl.identifier, data_columns))).alias(
        "place", "value"
    )
    return (
        bronze.select(*ORIGIN_COLUMNS, cells)
        .where(isnotnull("value"))
        .select(
            col(_EXPORT).alias("export_id"),
            col(_RECORD).alias("record_no"),
            lit(list(map(header_name, data_columns)))[col("place")].alias(
                "column_name"
            ),
            trim("value").alias("value"),
            (col("place") + 1).alias("column_no"),
            col(_RUN).alias("run_no"),
        )
    )


def consolidate(files: DataFrame) -> DataFrame:
    """Return one typed record per valid id, with the latest valid value of each attribute.

    A missing or invalid value never overwrites an older valid one, so a record may combine several
    source records. All attributes are reduced in one aggregation, applied map-side before the shuffle.
    """

    def trimmed_field(name: str) -> Column:
        return trim(field(lit(name)))

    def null_if_empty_or_corrupt(value: Column) -> Column:
        return when((value != "") & ~value.contains(REPLACEMENT_CHARACTER), value)

    capital_flag = trimmed_field("is_capital")
    validated_columns = {
        "municipio_name": null_if_empty_or_corrupt(col("municipio_name")),
        "state": when(has_known_state(), col("state")),
        "population": convert(trimmed_field("population"), "int"),
        "area_km2": convert(trimmed_field("area_km2"), "decimal(12,2)"),
        "founded_on": iso_date(trimmed_field("founded_on")),
        "is_capital": when(
            capital_flag.rlike(r"\A(?i:true|false)\z"), capital_flag.try_cast("boolean")
        ),
        "register_no": convert(trimmed_field("register_no"), "bigint"),
        "notes": null_if_empty_or_corrupt(trimmed_field("notes")),
    }
    order_key = struct(*EXPORT_ORDER, "record_no")
    latest_values = [
        max_by(name, when(isnotnull(name), order_key)).alias(name)
        for name in validated_columns
    ]
    records = (
        clean_rows(read_export_records(files))
        .withColumns(validated_columns)
        .where(has_usable_id())
        .groupBy("municipio_id")
        .agg(*latest_values, count_distinct("sender").alias("sender_count"))
    )
    extra_columns = [name for name in records.columns if name not in MUNICIPIOS.columns]
    return with_region(records).select(*MUNICIPIOS.columns, "region", *extra_columns)


def consolidate_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one typed record per municipality, using the latest valid values across exports."""
    warehouse = warehouse or scratch_warehouse(spark)
    records = consolidate(read_input(spark, data_dir, "export_files"))
    return warehouse.publish_and_read(records, CONSOLIDATED_EXPORTS)
