"""Data quality gates that keep bad loads out of silver, so readers see the last accepted load.

Each gate computes metrics for all loads in one pass, then evaluates the loads in date order. Only
loads that pass are read again and written.
"""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from smeltery.datasets import MUNICIPIOS, Dataset
from smeltery.functions.casts import exact_integer
from smeltery.plans.layers import clean_values, to_silver
from smeltery.plans.refresh import build_gold
from smeltery.plans.stamps import row_fingerprint, fingerprint_loads
from smeltery.reporting import create_report_df
from smeltery.sources.inputs import read_input
from smeltery.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

_VERDICTS_SCHEMA = (
    "ingestion_date date, row_count bigint, faulty_rows bigint, verdict string, "
    "published_date date, stamp string"
)


class _GateResult(NamedTuple):
    ingestion_date: date
    row_count: int
    faulty_rows: int
    verdict: str
    published_date: date | None
    stamp: str


def publish_strictly_typed(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Publish each load to silver, rejecting it if any non-null id is not an exact integer.

    Returns each load's status and the date of the load that silver holds afterwards.
    """
    raw_id = col("municipio_id")
    bad_id = when(exact_integer(raw_id).isNull(), raw_id)
    load_stats = sorted(
        bronze.groupBy("ingestion_date", bad_id.alias("bad_id"))
        .count()
        .groupBy("ingestion_date")
        .agg(
            F.sum(when(isnotnull("bad_id"), col("count")).otherwise(0)), F.max("bad_id")
        )
        .collect()
    )
    commits = warehouse.publish_in_turn(
        to_silver(bronze, replace(MUNICIPIOS, strict=True)),
        MUNICIPIOS.silver_table,
        "ingestion_date",
        [load_date for load_date, bad_id_count, _ in load_stats if not bad_id_count],
    )
    report_rows, published_date = [], None
    for load_date, bad_id_count, example_id in load_stats:
        if bad_id_count:
            log.error(
                "load=%s status=failed bad_ids=%d example=%r",
                load_date,
                bad_id_count,
                example_id,
            )
            report_rows.append((load_date, "failed", bad_id_count, 0, published_date))
        else:
            published_date = load_date
            report_rows.append(
                (load_date, "succeeded", 0, next(commits), published_date)
            )
    schema = "ingestion_date date, status string, bad_ids bigint, rows_written bigint, silver_date date"
    return create_report_df(warehouse.spark, report_rows, schema)


@dataclass(frozen=True)
class QualityGate:
    """Quality thresholds for a load. Stored as fractions so a load exactly at a threshold passes.

    Attributes:
        most_faults: the maximum fraction of rows that may match the dataset's fault rule.
        least_volume: the minimum row count, as a fraction of the last accepted load's.
    """

    most_faults: Fraction = Fraction(1, 10)
    least_volume: Fraction = Fraction(9, 10)

    def verdict(self, row_count: int, faulty_rows: int, baseline_rows: int) -> str:
        """Evaluate a load. `baseline_rows` is the last accepted load's row count, or 0 if none."""
        if faulty_rows > self.most_faults * row_count:
            return "too_many_faults"
        if row_count < self.least_volume * baseline_rows:
            return "too_few_rows"
        return "accepted"


def publish_with_quality_gate(
    warehouse: Warehouse,
    bronze: DataFrame,
    gate: QualityGate,
    dataset: Dataset = MUNICIPIOS,
    expected_dates: Collection[date] = (),
) -> DataFrame:
    """Publish new or changed loads that pass the gate to silver and gold, and return all verdicts.

    Can be run whenever a load arrives or is corrected. A late-arriving load is compared with the
    preceding accepted load, but never replaces a newer one. A date in `expected_dates` with no rows
    is evaluated as an empty load. Verdicts are written last, so an interrupted run can be retried.
    """
    table = dataset.verdicts_table
    audit_rows = warehouse.read(table).collect() if warehouse.exists(table) else []
    results = {row.ingestion_date: _GateResult(*row) for row in audit_rows}
    load_stats = dict.fromkeys(expected_dates, (0, 0, ""))
    if results:
        fingerprints = dict.fromkeys(expected_dates, "") | fingerprint_loads(bronze)
        unchanged_dates = [
            load_date
            for load_date, result in results.items()
            if fingerprints.get(load_date) == result.stamp
        ]
        bronze = bronze.where(~col("ingestion_date").isin(unchanged_dates))
        load_stats = {
            load_date: stats
            for load_date, stats in load_stats.items()
            if load_date not in unchanged_dates
        }

    published_date = max(
        (row.published_date for row in audit_rows if row.published_date), default=None
    )
    dates_to_publish = []
    load_stats |= _collect_load_stats(bronze, dataset)
    for load_date, (row_count, faulty_rows, fingerprint) in sorted(load_stats.items()):
        verdict = gate.verdict(
            row_count,
            faulty_rows,
            _previous_accepted_row_count(load_date, results.values()),
        )
        log.info(
            "load=%s rows=%d faulty_rows=%d verdict=%s",
            load_date,
            row_count,
            faulty_rows,
            verdict,
        )
        if verdict == "accepted" and load_date >= (published_date or load_date):
            published_date = load_date
            dates_to_publish.append(load_date)
        results[load_date] = _GateResult(
            load_date, row_count, faulty_rows, verdict, published_date, fingerprint
        )

    silver = to_silver(bronze, dataset)
    for _ in warehouse.publish_in_turn(
        silver, dataset.silver_table, "ingestion_date", dates_to_publish
    ):
        warehouse.publish(build_gold(warehouse, dataset), dataset.gold_table)
    audit_df = create_report_df(
        warehouse.spark, sorted(results.values()), _VERDICTS_SCHEMA
    )
    return warehouse.publish_and_read(audit_df.coalesce(1), table).drop("stamp")


def _collect_load_stats(
    bronze: DataFrame, dataset: Dataset
) -> dict[date, tuple[int, int, str]]:
    """Return the row count, faulty row count and fingerprint of each load."""
    null_checks = (isnull(name) for name in dataset.required)
    is_faulty = (
        expr(rule)
        if (rule := dataset.fault_rule)
        else reduce(or_, null_checks, lit(False))
    )
    stats_df = (
        clean_values(bronze.withColumn("_stamp", row_fingerprint(bronze)), dataset)
        .groupBy("ingestion_date")
        .agg(count("*"), count_if(is_faulty), F.sum("_stamp").cast("string"))
    )
    return {load_date: tuple(stats) for load_date, *stats in stats_df.collect()}


def _previous_accepted_row_count(
    load_date: date, results: Iterable[_GateResult]
) -> int:
    accepted = (result for result in results if result.verdict == "accepted")
    earlier = [result for result in accepted if result.ingestion_date < load_date]
    return max(earlier).row_count if earlier else 0


def silver_strict(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver one load at a time, failing any load that contains a non-integer id."""
    loads = read_input(spark, data_dir, "municipios_loads")
    return publish_strictly_typed(warehouse or scratch_warehouse(spark), loads)


def quality_gate_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each load to silver and gold only if it passes the fault and volume checks."""
    loads = read_input(spark, data_dir, "municipios_loads")
    return publish_with_quality_gate(
        warehouse or scratch_warehouse(spark), loads, QualityGate()
    )
