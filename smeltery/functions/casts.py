"""Casts from string columns that behave the same regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_replace,
    replace,
    when,
)

_PADDING_PATTERN = r"[\x00-\x20\x7f]*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?\d++{_PADDING_PATTERN}\z"
_NUMBER_PATTERN = (
    rf"\A{_PADDING_PATTERN}([+-]?)(?=[\d.])(\d*+)(?:\.\d*+)?{_PADDING_PATTERN}\z"
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def exact_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; return null if invalid or on overflow.

    Leading and trailing spaces and ASCII control characters are ignored.
    """
    # Check the regex first: try_cast throws and catches an exception for every invalid value.
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def lenient_integer(text: Column, integer_type: str = "int") -> Column:
    """Like `exact_integer`, but truncate the fractional part: '12.7' gives 12 and '.5' gives 0."""
    # Fast path: nearly all values start with a digit and have no decimal point, so skip the regex.
    is_fast_path = (text >= "0") & (text < ":") & ~text.contains(".")
    integer_part = regexp_replace(text, _NUMBER_PATTERN, r"$1\0$2")
    return (
        when(is_fast_path, text)
        .when(text.rlike(_NUMBER_PATTERN), integer_part)
        .try_cast(integer_type)
    )


def parse_unsigned_decimal(text: Column, decimal_type: str) -> Column:
    """Parse digits with an optional decimal comma or point, rounding half up; null if invalid."""
    normalized = replace(text, lit(","), lit("."))
    return when(text.rlike(r"\A\d++(?:[.,]\d++)?\z"), normalized.try_cast(decimal_type))


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-mm-dd format; return null if invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a date in strict dd/mm/yyyy format; return null if invalid."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(r"\A\d\d/\d\d/(?!0000)\d{4}\z"), iso_text.try_cast("date"))


def convert(text: Column, data_type: str) -> Column:
    """Cast text using the feeds' integer, decimal and date formats; return null if invalid."""
    if data_type in _INTEGER_TYPES:
        return lenient_integer(text, data_type)
    if data_type.startswith("decimal"):
        return parse_unsigned_decimal(text, data_type)
    if data_type == "date":
        return day_first_date(text)
    return text.try_cast(data_type)


def convert_or_fail(text: Column, data_type: str, label: str) -> Column:
    """Like `convert`, but fail the job on invalid values and never truncate a fractional part.

    Nulls are preserved. The error message includes `label` and the offending value.
    """
    cast_fn = exact_integer if data_type in _INTEGER_TYPES else convert
    error_message = concat(lit(f"{label} is no valid {data_type}: '"), text, lit("'"))
    return when(
        text.isNotNull(), coalesce(cast_fn(text, data_type), raise_error(error_message))
    )
