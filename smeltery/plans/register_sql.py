"""The register's cleaning rules in DuckDB SQL, as building blocks for the ``*_sql`` modules.

Those modules define a reference query for each job, written for clarity rather than scale, over
views named after the input tables. The tests compare each job's output with its reference query.
"""


def to_integer(expr: str, integer_type: str = "INTEGER") -> str:
    """Return SQL for a lenient integer cast. DuckDB's own cast would round and accept exponents."""
    return rf"""
    CASE WHEN regexp_full_match({expr}, '[\x00-\x20\x7f]*[+-]?(\d+|\d*\.\d*)[\x00-\x20\x7f]*')
         THEN TRY_CAST(regexp_extract({expr}, '[+-]') || '0'
                       || regexp_extract({expr}, '^[^\d.]*(\d*)', 1) AS {integer_type}) END"""


def parse_area(expr: str) -> str:
    """Return SQL that parses a number with a decimal comma or point."""
    return rf"""
    CASE WHEN regexp_full_match({expr}, ' *\d+([.,]\d+)? *')
         THEN TRY_CAST(replace({expr}, ',', '.') AS DECIMAL(12, 2)) END"""


def day(expr: str) -> str:
    """Return SQL that parses a date in dd/mm/yyyy format."""
    return rf"""
    CASE WHEN regexp_full_match({expr}, ' *\d\d/\d\d/\d\d\d\d *') AND {expr} NOT LIKE '%/0000%'
         THEN try_strptime(trim({expr}), '%d/%m/%Y')::DATE END"""


def to_alphanumeric(upper_expr: str) -> str:
    """Return SQL that strips accents from upper-case text and keeps only A-Z and 0-9."""
    return f"regexp_replace(strip_accents({upper_expr}), '[^A-Z0-9]', '', 'g')"


def standardize(expr: str) -> str:
    """Return SQL that trims and upper-cases text.

    DuckDB maps case one character to one, so the German sharp s is expanded to 'SS' explicitly.
    """
    return f"upper(replace(trim({expr}, ' '), 'ß', 'SS'))"


def region(state: str) -> str:
    """Return SQL that maps a cleaned state code to its region."""
    return f"""
    CASE WHEN {state} IN ('SP', 'RJ', 'MG', 'ES') THEN 'SUDESTE'
         WHEN {state} IN ('RS', 'SC', 'PR') THEN 'SUL'
         WHEN {state} IN ('GO', 'MT', 'MS', 'DF') THEN 'CENTRO_OESTE'
         WHEN {state} IN ('BA', 'PE', 'CE', 'MA', 'PB', 'PI', 'RN', 'AL', 'SE') THEN 'NORDESTE'
         WHEN {state} IN ('AM', 'PA', 'AC', 'AP', 'RO', 'RR', 'TO') THEN 'NORTE'
         ELSE 'UNKNOWN' END"""


def cleaned_subquery(table: str) -> str:
    """Return a subquery that cleans every row of a table and adds `region` and `raw_id`."""
    return f"""(
    SELECT * REPLACE ({to_integer("t.municipio_id")} AS municipio_id,
                      {standardize("t.municipio_name")} AS municipio_name,
                      {standardize("t.state")} AS state),
           {region(standardize("t.state"))} AS region, t.municipio_id AS raw_id
    FROM {table} t)"""


def silver(table: str) -> str:
    """Return a subquery that converts a table's rows to silver."""
    return f"(SELECT * EXCLUDE (raw_id) FROM {cleaned_subquery(table)} WHERE raw_id IS NOT NULL)"


def records(table: str, keys: str = "municipio_id") -> str:
    """Return a subquery of the silver rows with an integer id, deduplicated by `keys`."""
    return f"""(
    SELECT * FROM {silver(table)} WHERE municipio_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {keys} ORDER BY municipio_name NULLS LAST, state NULLS LAST) = 1)"""


def gold(bronze_table: str) -> str:
    """Return a query that aggregates a bronze table into sorted gold rows."""
    return f"""
    SELECT state, count(*) AS municipality_count, max(ingestion_date) AS reference_ingestion_date
    FROM {silver(bronze_table)} GROUP BY state ORDER BY municipality_count DESC, state NULLS FIRST"""


LOADS = """(
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS load_no
    FROM (SELECT DISTINCT ingestion_date FROM municipios_loads))"""

VALID_CHANGES = f"""(
    SELECT DISTINCT * EXCLUDE (raw_id) REPLACE ({to_integer("c.successor_id")} AS successor_id)
    FROM {cleaned_subquery("municipio_changes")} c
    WHERE op IN ('I', 'U', 'D') AND municipio_id IS NOT NULL)"""

LATEST_CHANGES = f"""(
    SELECT * FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY municipio_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

SPLIT_LINES = r"""(
    SELECT *, NOT regexp_full_match(text, '[ \t\n\v\f\r]*') AS is_record,
           [nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), '')
            FOR field IN regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM (SELECT *, regexp_replace(if(opens_with_mark, line[2:], line), '\r$', '') AS text
          FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id)
                          AND starts_with(line, chr(65279)) AS opens_with_mark
                FROM feed_lines)))"""

FEED_BRONZE = f"""(
    SELECT file_id, trim(fields[1], ' ') AS municipio_id, trim(fields[2], ' ') AS municipio_name,
           trim(fields[3], ' ') AS state, DATE '2024-01-15' AS ingestion_date
    FROM {SPLIT_LINES} WHERE is_record)"""

SILVER_DISTRICTS = f"""(
    SELECT {to_integer("d.distrito_id", "BIGINT")} AS distrito_id,
           {standardize("d.distrito_name")} AS distrito_name,
           {to_integer("d.municipio_id")} AS municipio_id,
           {to_integer("d.population")} AS population,
           {parse_area("d.area_km2")} AS area_km2, {day("d.created_on")} AS created_on,
           DATE '2024-01-15' AS ingestion_date
    FROM distritos_raw d WHERE d.distrito_id IS NOT NULL)"""
