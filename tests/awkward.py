"""Small input tables sampled from a few edge cases, so ties, nulls and duplicates are common.

All names, ids and corrupted text are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

MARK = chr(0xFEFF)
LOST = chr(0xFFFD)
NBSP = chr(0xA0)
COMBINING_TILDE = chr(0x303)

IDS = [
    *map(str, range(1, 25)),
    *["9999999"] * 6,
    *["007", " 7 ", "+8", "12.7", "12.", ".5", "-3", "\t4", "09999999", "2147483647"],
    *[None, None, "", " ", "abc", "1e3", "#N/D", "2147483648", f"5{NBSP}", "-"],
]
NAMES = [
    *[
        "São Brás",
        " são brás ",
        "SAO BRAS",
        "São-Brás",
        f"Sa{COMBINING_TILDE}o Brás",
        "SÃ£o BrÃ¡s",
    ],
    *[
        "Ita",
        "Iat",
        "Itá",
        "It",
        "Itaa",
        "Tia",
        "A",
        "B",
        "AB",
        "BA",
        "straße",
        "STRASSE",
    ],
    *[
        "Um;Dois",
        'Vila "Velha"',
        "a\\",
        f"S{LOST}o",
        f"Rio{NBSP}\t Doce ",
        "😀x",
        "x😀",
        "???",
    ],
    *[None, "", "  "],
]
STATES = [
    "SP",
    "SP",
    "SP",
    " sp ",
    "MG",
    "MG",
    "RS",
    "BA",
    "AM",
    "DF",
    "ZZ",
    "\tSP",
    "",
    " ",
    None,
]

LOAD_DATES = [date(2023, 1, 1) + timedelta(days) for days in (0, 9, 10, 40, 70, 100)]
START = datetime(2024, 1, 31, 23, 59, 59)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "municipios_raw": [
            *(_record(rng) for _ in range(70)),
            *[(None, None, None)] * 2,
        ],
        "municipios_loads": _generate_loads(rng),
        "municipio_changes": _generate_changes(rng),
        "feed_lines": _generate_feed_lines(rng),
        "feed_files": _generate_manifest(rng),
        "distritos_raw": [_generate_district(rng) for _ in range(150)],
        "export_files": [
            _generate_export(rng, export_id) for export_id in range(1, 60)
        ],
        "reviewed_pairs": [_generate_pair(rng, pair_id) for pair_id in range(-20, 100)],
        "zone_rules": [
            (30, "B", ["SP", "RS", "RS", None]),
            (10, "A", ["MG", "sp", ""]),
            (5, "NONE", None),
            (7, "EMPTY", []),
            (20, "B", ["MG", "ZZ", "RS"]),
        ],
    }


def _record(rng: Random) -> tuple:
    return rng.choice(IDS), rng.choice(NAMES), rng.choice(STATES)


def _generate_loads(rng: Random) -> list[tuple]:
    """Generate overlapping loads, one with only null ids, and two clean ones of different sizes."""
    first, second, null_ids_date, clean_date, small_clean_date, last = LOAD_DATES
    record_pool = [_record(rng) for _ in range(90)]
    rows = [
        (*row, day)
        for day in (first, second, last)
        for row in rng.choices(record_pool, k=110)
    ]
    rows += [(None, "Ita", "SP", null_ids_date)] * 3
    rows += [(str(record_id), "Ita", "MG", clean_date) for record_id in range(1, 21)]
    rows += [
        (str(record_id), "Ita", "MG", small_clean_date) for record_id in range(1, 18)
    ]
    rng.shuffle(rows)
    return rows


def _generate_changes(rng: Random) -> list[tuple]:
    """Generate CDC events with tied timestamps around month boundaries and none in March."""
    timestamps = [
        START + timedelta(seconds=offset) for offset in (0, 1, 29 * 86400, 61 * 86400)
    ]
    rows = []
    for change_id in rng.sample(range(1000), 160):
        op = rng.choice([*"IUUDDD", "u", None])
        changed_at = rng.choice(timestamps)
        delay = timedelta(
            seconds=rng.choice([-5, 0, 0.25, 86400, 86400.001, 40 * 86400])
        )
        record = (rng.choice(IDS), rng.choice(NAMES[:2] + [None]), rng.choice(STATES))
        rows.append(
            (change_id, op, *record, rng.choice(IDS), changed_at, changed_at + delay)
        )
    return rows + rng.choices(rows, k=40)


def _generate_line(rng: Random, values, delimiter: str) -> str:
    def format_field(value: str | None) -> str:
        text = value or ""
        if '"' in text or delimiter in text or rng.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    return delimiter.join(map(format_field, values))


def _generate_feed_lines(rng: Random) -> list[tuple]:
    """Generate files with valid and misplaced BOMs, line number gaps, and exact and near duplicates."""

    def random_line() -> str:
        fields = [*_record(rng), None, "x"][: rng.choice([1, 2, 3, 3, 3, 3, 4, 5])]
        edge_cases = [
            "",
            " ",
            "\t",
            " ID ;nome;uf",
            '"codigo";n',
            f"{MARK}9;Ita;SP",
            ";;",
        ]
        text = (
            rng.choice(edge_cases)
            if rng.random() < 0.25
            else _generate_line(rng, fields, ";")
        )
        return text + rng.choice(["", "", "\r"])

    files = [[random_line() for _ in range(rng.randint(1, 14))] for _ in range(10)]
    files += [
        [MARK + '"id";nome;uf', random_line()],
        [MARK, "id;a;b"],
        [MARK * 2 + "1;a;SP"],
        ["", " \r"],
    ]
    files += [
        files[0],
        files[0],
        files[0],
        files[1],
        files[1][::-1],
        ["a", "b"],
        ["ab"],
    ]
    rows = [(len(files) + 1, 1, "\x1a"), (len(files) + 1, 2, " \x01 \r")]
    for file_id, lines in enumerate(files, start=1):
        first, step = rng.choice([(1, 1), (1, 1), (3, 1), (1, 5)])
        rows += [
            (file_id, first + step * index, text) for index, text in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows


def _generate_manifest(rng: Random) -> list[tuple]:
    cutoff = datetime(2024, 1, 15)
    timestamps = [
        cutoff - timedelta(microseconds=1),
        cutoff,
        cutoff + timedelta(days=3),
    ]
    return [
        (
            file_id,
            "municipios.csv",
            rng.choice(timestamps),
            rng.choice([None, 0, 1, 2, 9]),
        )
        for file_id in rng.sample(range(1, 30), 22)
    ]


def _generate_district(rng: Random) -> tuple:
    return (
        rng.choice([*IDS, "1000000000001", "9223372036854775808"]),
        rng.choice(NAMES),
        rng.choice([*IDS, "77", "78"]),
        rng.choice(["5", "5", " 1200.0", "-1", "2147483647", "...", None]),
        rng.choice(
            ["1,005", " 2.994 ", "7", "9999999999,995", "1.200,5", "-1", ",5", "", None]
        ),
        rng.choice(
            ["29/02/2000", " 01/12/1963", "29/02/1900", "1/2/2000", "2000-01-02", None]
        ),
    )


def _generate_export(rng: Random, export_id: int) -> tuple:
    values_by_column = {
        "municipio_id": IDS,
        " Municipio_Name ": NAMES,
        "STATE": STATES,
        "state": ["second"],
        "": ["nameless"],
        "Área (km.²), `x`": ["1", "-2.50", None],
        "flag": ["true", " FALSE ", " "],
        "big": ["+7", "2147483648"],
        "huge": ["1", "9223372036854775808"],
        "day": ["2024-02-29", None],
        "no_day": ["2023-02-29", "2024-01-01"],
        "record_no": ["1"],
        "unused": [None],
    }
    delimiter = rng.choice([";", ",", "|", "\t", "", None, "::"])
    header = rng.sample(list(values_by_column), rng.randint(1, 6))
    lines = [_generate_line(rng, header, delimiter or ";")]
    for _ in range(rng.choice([0, 1, 6])):
        fields = [*(rng.choice(values_by_column[name]) for name in header), "extra"]
        lines.append(
            _generate_line(rng, fields[: rng.randint(1, len(fields))], delimiter or ";")
        )
    lines.insert(rng.randint(0, len(lines)), rng.choice(["", " \t"]))
    line_ending = rng.choice(["\n", "\r\n"])
    text = rng.choice([line_ending.join(lines)] * 9 + ["", " "]) + rng.choice(
        ["", line_ending]
    )
    charset, encoding = rng.choice(
        [
            ("UTF-8", "utf-8"),
            (None, "utf-8-sig"),
            ("ISO-8859-1", "latin-1"),
            (None, "latin-1"),
        ]
    )
    exported_at = datetime(2024, rng.choice([1, 3, 4]), 1, rng.choice([0, 23]))
    sender = rng.choice(["a", "a", "a", "A", "b"])
    return (
        export_id,
        sender,
        exported_at,
        charset,
        delimiter,
        text.encode(encoding, "replace"),
    )


def _generate_pair(rng: Random, pair_id: int) -> tuple:
    return (
        pair_id,
        *_record(rng)[1:],
        *_record(rng)[1:],
        rng.choice([True, False, None]),
    )
