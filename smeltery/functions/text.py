"""Column expressions for text normalization, from trimming to encoding repair."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    length,
    lit,
    octet_length,
    reflect,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    upper,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# A code point that Unicode permanently reserves and never assigns to a character.
NONCHARACTER = chr(0xFFFF)

# No code point at or above this one decomposes into an upper-case ASCII letter.
_END_OF_ACCENTED_CAPITALS = 0x2200


def standardize(text: Column) -> Column:
    """Trim spaces (U+0020 only) and convert to upper case using full Unicode case mapping."""
    return upper(trim(text))


def is_ascii(text: Column) -> Column:
    """Check whether text is pure ASCII. This is much cheaper than any of the repair functions."""
    return length(text) == octet_length(text)


def fix_double_encoding(text: Column) -> Column:
    """Repair UTF-8 text misread as Latin-1 ('SÃ£o'); leave other text unchanged."""
    is_latin_1 = ~is_ascii(text) & text.rlike(r"\A[\x00-\xff]*+\z")
    raw_bytes = when(is_latin_1, encode(text, "ISO-8859-1"))
    return coalesce(try_validate_utf8(raw_bytes.cast("string")), text)


def is_garbled(text: Column) -> Column:
    """Check for replacement characters or double-encoding mojibake ('Ã£')."""
    return text.contains(REPLACEMENT_CHARACTER) | text.rlike(r"[ÂÃ][\x80-\xbf]")


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    composed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    # Text entirely below U+0300, where the combining marks start, is already in NFC.
    return when(text.rlike(r"[^\x00-\x{2ff}]"), composed).otherwise(text)


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of spaces, tabs and non-breaking spaces to a single space, then trim."""
    return trim(regexp_replace(text, r"[ \t\xa0]++", " "))


def repair(text: Column) -> Column:
    """Normalize a name: fix double encoding, apply NFC, collapse whitespace and upper-case it."""
    return upper(collapse_whitespace(normalize_nfc(fix_double_encoding(text))))


def strip_accents(capitals: Column) -> Column:
    """Replace accented Latin letters in upper-case text with their base letters."""
    stripped = translate(capitals, *_build_accent_translation())
    return when(is_ascii(capitals), capitals).otherwise(stripped)


def letters_and_digits(capitals: Column) -> Column:
    """Strip accents from upper-case text and remove everything except A-Z and 0-9."""
    return regexp_replace(strip_accents(capitals), "[^A-Z0-9]++", "")


@cache
def _build_accent_translation() -> tuple[str, str]:
    base_by_char = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, _END_OF_ACCENTED_CAPITALS))
    }
    accent_map = {
        char: base
        for char, base in base_by_char.items()
        if base in string.ascii_uppercase
    }
    return "".join(accent_map), "".join(accent_map.values())
