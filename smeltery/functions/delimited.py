"""Column expressions for parsing single lines of delimited text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    # Fast path: nearly all lines start with a visible character, so skip the regex for them.
    return (line < "!") & ~line.rlike(r"\S")


def starts_with_field(line: Column, words: Iterable[str], delimiter: str) -> Column:
    """Check whether the unquoted, trimmed first field is in `words` (ASCII, case-insensitive)."""
    words_pattern = "|".join(map(re.escape, words))
    return line.rlike(
        rf'(?i)\A("?) *+(?:{words_pattern}) *+\1(?:{re.escape(delimiter)}|\z)'
    )


def drop_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def escape_regex(text: Column) -> Column:
    """Escape text so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def split_fields(line: Column, delimiter_pattern: Column) -> Column:
    """Split a line into field values. Double-quoted fields may contain delimiters and are unquoted.

    The delimiter is a column, so files of different dialects are split in the same pass.
    """
    parsed_fields = transform(_extract_raw_fields(line, delimiter_pattern), unquote)
    return when(line.contains('"'), parsed_fields).otherwise(
        split(line, delimiter_pattern)
    )


def count_fields(line: Column, delimiter: str) -> Column:
    """Count the fields that `split_fields` would return for a line, including empty ones."""
    quote_aware_count = size(_extract_raw_fields(line, escape_regex(lit(delimiter))))
    delimiter_bytes = octet_length(line) - octet_length(replace(line, lit(delimiter)))
    simple_count = (delimiter_bytes / len(delimiter.encode())).cast("int") + 1
    return when(line.contains('"'), quote_aware_count).otherwise(simple_count)


def _extract_raw_fields(line: Column, delimiter_pattern: Column) -> Column:
    field_pattern = concat(
        lit(rf"(?s)\G({_QUOTED_FIELD}|.*?)(?:\n\z|"), delimiter_pattern, lit(")")
    )
    return regexp_extract_all(concat(line, lit("\n")), field_pattern, 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    is_quoted = field.like('"%"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
