"""Data quality checks for malformed, missing and duplicate files in a delivery.

Files are stored as one row per line (`file_id`, `line_no`, `line`). No job collects a whole file
in a single task, so the checks tolerate heavily skewed file sizes.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.delimited import count_fields, is_blank, starts_with_field
from smeltery.functions.labels import first_matching_label
from smeltery.functions.text import BYTE_ORDER_MARK, REPLACEMENT_CHARACTER
from smeltery.operators.cleaning import with_column_no_pushdown
from smeltery.operators.grouping import min_per_key
from smeltery.operators.ordering import OrderedRows, sum_before
from smeltery.operators.skew import find_hot_keys, lookup_join
from smeltery.plans.layers import to_bronze
from smeltery.plans.register import DELIVERY_DATE
from smeltery.sources.feeds import DELIMITER, parse_line, with_line_text
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import MaterializedResult, materialize
from smeltery.warehouse import Warehouse, scratch_warehouse

log = logging.getLogger(__name__)

QUARANTINED_LINES = "quarantine.municipios_lines"

# First-column names that identify a header row, which some senders add despite the data contract.
HEADER_WORDS = ("id", "codigo", "municipio_id")

# Delimiters used by senders, by name. The expected delimiter is listed first so that it wins ties.
COMMON_DELIMITERS = {"semicolon": DELIMITER, "comma": ",", "bar": "|", "tab": "\t"}

_EXPECTED_FIELD_COUNT = len(MUNICIPIOS.columns)


def annotate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the `text`, `is_record`, `is_header` and `field_count` columns to each line."""
    text = col("text")
    return with_line_text(lines_df).withColumns(
        {
            "is_record": ~is_blank(text),
            "is_header": starts_with_field(text, HEADER_WORDS, DELIMITER),
            "field_count": count_fields(text, DELIMITER),
        }
    )


def validate_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split non-blank lines into valid records and malformed lines with a rejection reason."""
    checks = {
        "blank": ~col("is_record"),
        "header": col("is_header"),
        "too_few_fields": col("field_count") < _EXPECTED_FIELD_COUNT,
        "too_many_fields": col("field_count") > _EXPECTED_FIELD_COUNT,
        "bad_encoding": col("line").contains(REPLACEMENT_CHARACTER),
    }
    labeled_df = with_column_no_pushdown(
        annotate_lines(lines_df), "reason", first_matching_label(checks, "sound")
    )
    record = parse_line(col("text"), MUNICIPIOS.columns)
    valid_df = labeled_df.where(col("reason") == "sound").select(inline(array(record)))
    malformed_df = labeled_df.where(~col("reason").isin("sound", "blank"))
    return valid_df, malformed_df.select(
        "file_id", "line_no", "reason", "field_count", "line"
    )


def check_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Validate each file's most common field count and first record against the expected schema."""
    record_count = col("records")
    record_line_no = when(col("is_record"), col("line_no"))
    field_counts_df = (
        annotate_lines(lines_df)
        .groupBy("file_id", "field_count")
        .agg(
            F.count(record_line_no).alias("records"),
            F.min("line_no").alias("first_line"),
            min_by(col("line").startswith(BYTE_ORDER_MARK), "line_no").alias(
                "is_marked"
            ),
            F.min(record_line_no).alias("first_record"),
            min_by("is_header", record_line_no).alias("is_header"),
        )
    )
    frequency_sort_key = when(record_count > 0, struct(-record_count, "field_count"))
    file_stats_df = field_counts_df.groupBy("file_id").agg(
        F.sum(record_count).alias("record_count"),
        min_by("field_count", frequency_sort_key).alias("usual_fields"),
        (F.sum(record_count) - F.max(record_count)).alias("odd_records"),
        coalesce(min_by("is_header", "first_record"), lit(False)).alias("has_header"),
        min_by("is_marked", "first_line").alias("has_bom"),
    )
    checks = {
        "empty": col("record_count") == 0,
        "wrong_layout": col("usual_fields") != _EXPECTED_FIELD_COUNT,
        "header": col("has_header"),
    }
    return file_stats_df.withColumn("verdict", first_matching_label(checks, "ok"))


def detect_delimiters(lines_df: DataFrame) -> DataFrame:
    """For each file, find the delimiter that yields the expected field count for the most records.

    The delimiter is null if no candidate matches any record, which means the file has a different
    schema or no records.
    """
    text = col("text")
    match_counts = {
        name: count_if(
            ~is_blank(text) & (count_fields(text, delimiter) == _EXPECTED_FIELD_COUNT)
        )
        for name, delimiter in COMMON_DELIMITERS.items()
    }
    max_count = greatest(*match_counts.values())
    best_delimiter = first_matching_label(
        {
            name: (count == max_count) & (max_count > 0)
            for name, count in match_counts.items()
        }
    )
    return (
        with_line_text(lines_df)
        .groupBy("file_id")
        .agg(
            best_delimiter.alias("delimiter"),
            max_count.alias("fitting_records"),
            count_if(~is_blank(text)).alias("record_count"),
        )
    )


def reconcile_manifest(
    lines_df: DataFrame, manifest: DataFrame, run_date: date
) -> DataFrame:
    """Reconcile line counts with the manifest. Files delivered on or after `run_date` are late."""
    line_counts_df = lines_df.groupBy("file_id").count()
    declared_count = col("declared_lines")
    received_count = coalesce("count", lit(0))
    status = first_matching_label(
        {
            "unlisted": isnull("listed"),
            "undeclared": declared_count.isNull(),
            "complete": received_count == declared_count,
            "missing": received_count == 0,
            "short": received_count < declared_count,
        },
        "excess",
    )
    return (
        manifest.withColumn("listed", lit(True))
        .join(line_counts_df, "file_id", "full")
        .select(
            "file_id",
            declared_count,
            received_count.alias("received_lines"),
            status.alias("status"),
            (col("delivered_at").cast("date") >= lit(run_date)).alias("is_late"),
        )
    )


def find_resent_files(lines_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Map each file to its original, the earliest delivered file with identical content."""
    fingerprints = _fingerprint_files(lines_df)
    content_keys = ["line_count", "digest_a", "digest_b"]
    timestamped_df = fingerprints.rows.join(
        manifest.select("file_id", "delivered_at"), "file_id", "left"
    )
    originals_df = min_per_key(
        timestamped_df, content_keys, ["delivered_at", "file_id"]
    ).select(*content_keys, col("file_id").alias("original_file_id"))
    hot_keys = find_hot_keys(fingerprints.rows, content_keys, fingerprints.count)
    return lookup_join(
        fingerprints.rows, originals_df, content_keys, hot=hot_keys
    ).select(
        "file_id",
        "original_file_id",
        (col("file_id") != col("original_file_id")).alias("is_resend"),
        "line_count",
    )


def _fingerprint_files(lines_df: DataFrame) -> MaterializedResult:
    """Compute a 128-bit digest of each file's ordered lines.

    Each line is hashed with its position and the hashes are XORed. XOR is order-independent, so
    lines are aggregated map-side instead of being shuffled. The position is the line number,
    except in files that aren't numbered 1 to n; only those files are sorted and renumbered.
    """
    fingerprints = materialize(
        _compute_digests(lines_df, col("line_no")), irregular=count_if("is_irregular")
    )
    if not fingerprints.figures["irregular"]:
        return fingerprints
    irregular_df = fingerprints.rows.where("is_irregular").select(
        "file_id", "is_irregular"
    )
    hot_keys = find_hot_keys(lines_df, ["file_id"])
    flagged_df = lookup_join(
        lines_df,
        irregular_df,
        ["file_id"],
        table_rows=fingerprints.figures["irregular"],
        hot=hot_keys,
    )
    ordered_lines = OrderedRows.of(
        flagged_df.where("is_irregular"), ["file_id"], ["line_no"], hot_keys
    )
    indexed_df = ordered_lines.measure(lines_before=sum_before(lit(1))).rows()
    recomputed_df = _compute_digests(indexed_df, col("lines_before") + 1)
    return materialize(
        fingerprints.rows.where(~col("is_irregular")).unionByName(recomputed_df)
    )


def _compute_digests(lines_df: DataFrame, position: Column) -> DataFrame:
    return lines_df.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        bit_xor(xxhash64(position, "line")).alias("digest_a"),
        bit_xor(xxhash64("line", position)).alias("digest_b"),
        ((F.min(position) != 1) | (F.max(position) != F.count("*"))).alias(
            "is_irregular"
        ),
    )


def quarantine_malformed_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Load valid lines into bronze, quarantine malformed lines, and return the quarantine table."""
    warehouse = warehouse or scratch_warehouse(spark)
    valid_df, malformed_df = validate_lines(read_input(spark, data_dir, "feed_lines"))
    rejected_count = warehouse.publish(malformed_df, QUARANTINED_LINES)
    accepted_count = warehouse.publish(
        to_bronze(valid_df, MUNICIPIOS, run_date), MUNICIPIOS.bronze_table
    )
    log.info("lines_accepted=%d lines_rejected=%d", accepted_count, rejected_count)
    return warehouse.read(QUARANTINED_LINES)


def feed_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, before loading, that each delivered file has three fields and no header."""
    return check_file_schemas(read_input(spark, data_dir, "feed_lines"))


def detect_feed_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter so that files in an unexpected format can still be parsed."""
    return detect_delimiters(read_input(spark, data_dir, "feed_lines"))


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DELIVERY_DATE
) -> DataFrame:
    """Find missing, truncated, unlisted and late files by comparing a delivery with its manifest."""
    lines_df = read_input(spark, data_dir, "feed_lines")
    return reconcile_manifest(
        lines_df, read_input(spark, data_dir, "feed_files"), run_date
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were delivered more than once, to avoid double-counting their rows."""
    lines_df = read_input(spark, data_dir, "feed_lines")
    return find_resent_files(lines_df, read_input(spark, data_dir, "feed_files"))
