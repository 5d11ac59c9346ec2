"""Recover records from feed lines rejected for having the wrong number of fields.

Each line is reparsed once per common formatting error. A candidate parse is accepted only if it
yields an integer id, a name and a known state, which excludes totals lines and junk.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    struct,
    when,
)

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.delimited import count_fields, escape_regex, split_fields
from smeltery.operators.grouping import min_per_key
from smeltery.operators.skew import find_hot_keys, lookup_join
from smeltery.plans.deliveries import COMMON_DELIMITERS
from smeltery.plans.register import (
    unambiguous_states_by_id,
    has_known_state,
    has_name,
    rows_with_integer_id,
    silver_rows,
)
from smeltery.sources.feeds import DELIMITER, non_blank_lines
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize

_LINE_KEY = ["file_id", "line_no"]
_EXPECTED_FIELD_COUNT = len(MUNICIPIOS.columns)


def recover_malformed_lines(lines_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return a cleaned record and its `remedy` for each recoverable line with a wrong field count.

    The remedies, in priority order:

    * ``other_delimiter``: the line has three fields separated by another common delimiter.
    * ``extra_fields``: the record is the first three fields.
    * ``split_name``: the name is unquoted and contains the delimiter.
    * ``missing_state``: the line has two fields, and `reference_df` (an earlier delivery) has
      exactly one known state for the id.
    """
    malformed_df = non_blank_lines(lines_df).where(
        count_fields(col("text"), DELIMITER) != _EXPECTED_FIELD_COUNT
    )
    parses = materialize(_plausible_parses(malformed_df))
    hot_keys = find_hot_keys(parses.rows, ["municipio_id"], parses.count)
    valid_df = (
        lookup_join(
            parses.rows,
            unambiguous_states_by_id(silver_rows(reference_df)),
            ["municipio_id"],
            hot=hot_keys,
        )
        .withColumn("state", coalesce("state", "state_of_id"))
        .where(has_known_state())
    )
    return min_per_key(
        valid_df, _LINE_KEY, ["turn", "remedy", *MUNICIPIOS.columns]
    ).drop("turn")


def _plausible_parses(malformed_df: DataFrame) -> DataFrame:
    """Return one row per candidate parse with an integer id and a name. Only state can be null."""
    parses = [
        struct(lit(remedy).alias("remedy"), fields)
        for remedy, fields in _candidate_parses()
    ]
    values = {
        name: get("reading.fields", index)
        for index, name in enumerate(MUNICIPIOS.columns)
    }
    parsed_df = (
        malformed_df.withColumn("written", _split_on_delimiter(DELIMITER))
        .select(*_LINE_KEY, posexplode_outer(array(*parses)).alias("turn", "reading"))
        .where(array_size("reading.fields") == _EXPECTED_FIELD_COUNT)
        .withColumns(values)
        .where(has_name())
    )
    return rows_with_integer_id(parsed_df).select(
        *_LINE_KEY, "turn", "reading.remedy", *MUNICIPIOS.columns
    )


def _candidate_parses() -> list[tuple[str, Column]]:
    """Return (remedy, `fields` expression) pairs built from the `text` and `written` columns."""
    tokens = col("written")
    field_count = array_size(tokens)
    name = array_join(F.slice(tokens, 2, field_count - 2), DELIMITER)
    other_delimiters = [sep for sep in COMMON_DELIMITERS.values() if sep != DELIMITER]
    parses = [
        *[
            ("other_delimiter", _split_on_delimiter(delimiter))
            for delimiter in other_delimiters
        ],
        ("extra_fields", F.slice(tokens, 1, _EXPECTED_FIELD_COUNT)),
        (
            "split_name",
            when(
                field_count > _EXPECTED_FIELD_COUNT,
                array(tokens[0], name, tokens[field_count - 1]),
            ),
        ),
        ("missing_state", array_append(tokens, lit(None).cast("string"))),
    ]
    return [(remedy, fields.alias("fields")) for remedy, fields in parses]


def _split_on_delimiter(delimiter: str) -> Column:
    return split_fields(col("text"), escape_regex(lit(delimiter)))


def salvage_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from lines with a wrong delimiter, extra fields or a missing state."""
    lines_df = read_input(spark, data_dir, "feed_lines")
    return recover_malformed_lines(
        lines_df, read_input(spark, data_dir, "municipios_raw")
    )
