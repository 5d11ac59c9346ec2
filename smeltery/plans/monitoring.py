"""Source monitoring: reconciliation and drift checks for issues that row-level rules miss."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    regexp_extract,
    struct,
    trim,
    when,
)

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.delimited import count_fields
from smeltery.functions.labels import first_matching_label
from smeltery.functions.text import (
    REPLACEMENT_CHARACTER,
    is_ascii,
    letters_and_digits,
    standardize,
)
from smeltery.operators.cleaning import UNKNOWN
from smeltery.operators.grouping import min_per_key
from smeltery.operators.ordering import join_as_of
from smeltery.plans.register import (
    DELIVERY_DATE,
    KNOWN_STATES,
    LoadCalendar,
    clean_rows,
    has_usable_id,
    rows_with_integer_id,
    is_delete,
    get_latest_changes,
    records,
    get_valid_changes,
)
from smeltery.plans.renames import resolve_column_aliases, match_columns
from smeltery.plans.salvage import recover_malformed_lines
from smeltery.plans.schemas import read_export_records
from smeltery.sources.feeds import DELIMITER, non_blank_lines, parse_line
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize

# Pseudocount added to every bin so that empty bins have a finite logarithm.
_SMOOTHING = 0.5

_RECORD_COLUMNS = ("municipio_name", "state")

# Parse quality of a feed line, from most to least complete.
_WHOLE, _WITHOUT_STATE, _ONLY_THE_ID = range(3)


def compare_with_register(
    files: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compare exported records with the register as of export time, and count outcomes per sender.

    The register is the full `snapshot` with `changes` applied up to that time. Records without a
    usable id can't be compared and are excluded. Columns that a sender renamed are matched by
    their values, and columns missing from a file are not compared.
    """
    record = struct(*_RECORD_COLUMNS).alias("record")
    resolved, sources = resolve_column_aliases(files, match_columns(files, snapshot))
    has_column = [
        array_contains("columns", sources[name]).alias(name) for name in _RECORD_COLUMNS
    ]
    exported = clean_rows(read_export_records(resolved, sources)).select(
        "sender",
        "municipio_id",
        col("exported_at").alias("moment"),
        record,
        struct(*has_column).alias("delivered"),
    )
    name_differs, state_differs = (
        col(f"delivered.{name}") & ~equal_null(f"event.record.{name}", f"record.{name}")
        for name in _RECORD_COLUMNS
    )
    change_log = get_valid_changes(changes).select(
        "municipio_id", col("changed_at").alias("moment"), "change_id", "op", record
    )
    baseline = records(snapshot).select("municipio_id", record)
    register = change_log.unionByName(baseline, allowMissingColumns=True)
    join_inputs = [
        materialize(df).rows.where(has_usable_id()) for df in (exported, register)
    ]
    findings = {
        "unknown": isnull("event"),
        "retired": col("event.op") == "D",
        "differing": name_differs | state_differs,
        "agreeing": lit(True),
    }
    counts = [
        count_if(col("finding") == name).alias(f"{name}_records") for name in findings
    ]
    return (
        join_as_of(
            *join_inputs, keys=["municipio_id"], time="moment", tie_break="change_id"
        )
        .withColumn("finding", first_matching_label(findings))
        .groupBy("sender")
        .agg(count("*").alias("record_count"), *counts)
        .withColumn("agreeing_share", col("agreeing_records") / col("record_count"))
    )


def parse_delivery_records(lines: DataFrame, previous_delivery: DataFrame) -> DataFrame:
    """Parse a delivery's lines, keeping the most complete record (lowest `legible`) for each id.

    Lines with the wrong field count are recovered using `previous_delivery`. If recovery fails,
    only the id at the start of the line is kept.
    """
    text = col("text")
    non_blank = non_blank_lines(lines)
    well_formed = count_fields(text, DELIMITER) == len(MUNICIPIOS.columns)
    leading_id = regexp_extract(text, r'\A[ "]*+([+-]?\d++)', 1)
    parsed = non_blank.select(
        when(well_formed, _WHOLE).otherwise(_ONLY_THE_ID).alias("legible"),
        inline(
            array(
                parse_line(
                    when(well_formed, text).otherwise(leading_id), MUNICIPIOS.columns
                )
            )
        ),
    )
    recovered = recover_malformed_lines(lines, previous_delivery).select(
        when(col("remedy") == "missing_state", _WITHOUT_STATE).otherwise(_WHOLE),
        *MUNICIPIOS.columns,
    )
    candidates = rows_with_integer_id(parsed).drop("region").union(recovered)
    return min_per_key(candidates, ["municipio_id"], ["legible", *_RECORD_COLUMNS])


def compare_log_with_delivery(
    previous_delivery: DataFrame,
    changes: DataFrame,
    lines: DataFrame,
    delivery_date: date,
) -> DataFrame:
    """Return the usable ids for which a delivery's `lines` and the change log disagree.

    The expected records are `previous_delivery` with all `changes` before `delivery_date` applied.
    They match the new delivery if no change was lost. Names are compared ignoring accents and
    punctuation. Records too corrupt to compare are labelled ``unreadable``, which does not
    indicate an error in the log.
    """
    change_log = get_valid_changes(changes).where(
        col("changed_at").cast("date") < lit(delivery_date)
    )
    # Baseline records have no timestamp, so any change supersedes them.
    history = change_log.unionByName(
        records(previous_delivery), allowMissingColumns=True
    )
    register = get_latest_changes(history, *_RECORD_COLUMNS)
    expected = register.select(
        "municipio_id", "op", struct(*_RECORD_COLUMNS).alias("logged")
    )
    delivered = parse_delivery_records(lines, previous_delivery).select(
        "municipio_id", "legible", struct(*_RECORD_COLUMNS).alias("delivered")
    )
    names = [
        letters_and_digits(col(side)["municipio_name"])
        for side in ("logged", "delivered")
    ]
    parse_quality = col("legible")
    name_differs = ~equal_null(*names)
    has_replacement_char = col("delivered.municipio_name").contains(
        REPLACEMENT_CHARACTER
    )
    findings = {
        "never_logged": isnull("logged") & (parse_quality != _ONLY_THE_ID),
        "not_delivered": isnull("delivered"),
        "delivered_after_delete": is_delete(),
        "other_state": (parse_quality == _WHOLE)
        & ~equal_null("logged.state", "delivered.state"),
        "unreadable": (parse_quality == _ONLY_THE_ID)
        | (name_differs & has_replacement_char),
        "other_name": name_differs,
    }
    return (
        expected.join(delivered, "municipio_id", "full")
        .where(has_usable_id() & (isnotnull("delivered") | ~is_delete()))
        .select(
            "municipio_id",
            first_matching_label(findings).alias("finding"),
            col("logged.municipio_name").alias("logged_name"),
            col("logged.state").alias("logged_state"),
            col("delivered.municipio_name").alias("delivered_name"),
            col("delivered.state").alias("delivered_state"),
        )
        .where(isnotnull("finding"))
    )


def measure_drift(
    bronze: DataFrame, features: Mapping[str, Column], drift_threshold: float = 0.1
) -> DataFrame:
    """Measure each feature's distribution drift between consecutive loads.

    Each feature assigns rows to a few bins, with null as its own bin. `stability_index` is the
    population stability index (PSI): 0 for identical distributions, and by convention moderate
    from 0.1 and large from 0.25.
    """
    calendar = LoadCalendar.of(bronze)
    bins = {name: feature.cast("string") for name, feature in features.items()}
    counts = (
        bronze.withColumns(bins)
        .unpivot("ingestion_date", list(features), "trait", "bin")
        .groupBy("ingestion_date", "trait", "bin")
        .count()
    )

    def smoothed_share(count_column: str) -> Column:
        smoothed = col(count_column) + _SMOOTHING
        return smoothed / F.sum(smoothed).over(
            Window.partitionBy("ingestion_date", "trait")
        )

    current = smoothed_share("count")
    previous = smoothed_share("count_before")
    return (
        calendar.beside_load_before(counts, ["trait", "bin"])
        .where(isnotnull("count_before"))
        .withColumn("shift", (current - previous) * log(current / previous))
        .groupBy("ingestion_date", "trait")
        .agg(F.sum("shift").alias("stability_index"))
        .withColumn("has_drifted", col("stability_index") >= drift_threshold)
    )


def _municipio_drift_features() -> dict[str, Column]:
    """Return raw municipality features that tend to drift when an export changes or breaks."""
    name = col("municipio_name")
    state = standardize(col("state"))
    id_length = F.length("municipio_id")

    def log2_bin(length: Column) -> Column:
        return concat(lit("below 2^"), F.length(F.bin(length)))

    return {
        "known_state": when(~state.isin(*KNOWN_STATES), UNKNOWN).otherwise(state),
        "id_length": when(id_length < 16, id_length.cast("string")).otherwise(
            log2_bin(id_length)
        ),
        "name_length": log2_bin(F.length(name)),
        "name_is_ascii": is_ascii(name),
        "name_is_padded": name != trim(name),
    }


def export_agreement_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify senders with stale exports by comparing with the register as of export time."""
    tables = ("export_files", "municipios_raw", "municipio_changes")
    return compare_with_register(
        *[read_input(spark, data_dir, name) for name in tables]
    )


def change_log_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Find lost changes by reconciling the latest delivery with the previous one plus the log."""
    previous_delivery = read_input(spark, data_dir, "municipios_raw")
    changes = read_input(spark, data_dir, "municipio_changes")
    lines = read_input(spark, data_dir, "feed_lines")
    return compare_log_with_delivery(previous_delivery, changes, lines, run_date)


def distribution_drift_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose state, id or name distributions drifted from the previous load."""
    return measure_drift(
        read_input(spark, data_dir, "municipios_loads"), _municipio_drift_features()
    )
