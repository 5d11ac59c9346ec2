"""Pure Python reference implementations of logic that SQL can't express. For small inputs only."""

import csv
import re
import unicodedata
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime
from string import whitespace


def standardize(text: str | None) -> str | None:
    return text and text.strip(" ").upper()


def lenient_integer(text: str | None) -> int | None:
    match = re.fullmatch(
        r"([+-]?)(?=.)([0-9]*)(\.[0-9]*)?", (text or "").strip(whitespace)
    )
    value = match and int(f"{match[1]}0{match[2]}")
    return value if match and -(2**31) <= value < 2**31 else None


def repair_name(name: str) -> str:
    with suppress(UnicodeError):
        name = name.encode("latin-1").decode("utf-8")
    return (
        re.sub("[ \t\xa0]+", " ", unicodedata.normalize("NFC", name)).strip(" ").upper()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, previous_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def is_one_edit_apart(left: str, right: str) -> bool:
    transpositions = {
        left[:i] + left[i + 1] + left[i] + left[i + 2 :] for i in range(len(left) - 1)
    }
    return left != right and (
        edit_distance(left, right) == 1 or right in transpositions
    )


@dataclass
class Export:
    export_id: int
    sender: str
    exported_at: datetime
    columns: list[str] | None
    records: list[dict]


def parse_exports(files: list[tuple]) -> list[Export]:
    """Parse `export_files` rows with Python's csv module and sort them by export time and id."""
    exports = []
    for export_id, sender, exported_at, charset, delimiter, content in files:
        text = content.decode(
            "latin-1" if charset == "ISO-8859-1" else "utf-8-sig", "replace"
        )
        lines = [
            line.removesuffix("\r")
            for line in text.split("\n")
            if line.strip(whitespace)
        ]
        rows = [split_line(line, delimiter or ";") for line in lines]
        header = [name.strip(" ").lower() for name in rows[0]] if rows else []
        columns = [name for name in dict.fromkeys(header) if name]
        records = [
            {
                name: (fields + [""] * len(header))[header.index(name)] or None
                for name in columns
            }
            for fields in rows[1:]
        ]
        exports.append(
            Export(export_id, sender, exported_at, columns if rows else None, records)
        )
    return sorted(exports, key=lambda export: (export.exported_at, export.export_id))


def split_line(line: str, delimiter: str) -> list[str]:
    fields = next(csv.reader([line.replace(delimiter, "\x1f")], delimiter="\x1f"))
    return [field.replace("\x1f", delimiter) for field in fields]


def narrowest_type(values: list[str]) -> str:
    def is_integer(value: str, bits: int) -> bool:
        limit = 2 ** (bits - 1)
        return bool(re.fullmatch("[+-]?[0-9]+", value)) and -limit <= int(value) < limit

    def is_iso_date(value: str) -> bool:
        with suppress(ValueError):
            return date.fromisoformat(value).isoformat() == value
        return False

    type_checks = {
        "boolean": lambda value: value.lower() in ("true", "false"),
        "int": lambda value: is_integer(value, 32),
        "bigint": lambda value: is_integer(value, 64),
        "double": lambda value: re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value),
        "date": is_iso_date,
    }
    candidates = (
        name
        for name, check in type_checks.items()
        if values and all(map(check, values))
    )
    return next(candidates, "string")
