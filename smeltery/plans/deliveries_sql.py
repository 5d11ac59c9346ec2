"""DuckDB SQL equivalents of the jobs in `deliveries`."""

from smeltery.plans.register_sql import SPLIT_LINES

_LINES_CTE = f"""
lines AS (
    SELECT *, len(fields)::INTEGER AS field_count,
           lower(trim(coalesce(fields[1], ''), ' ')) IN ('id', 'codigo', 'municipio_id') AS heads
    FROM {SPLIT_LINES})"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {_LINES_CTE}
SELECT file_id, line_no,
       CASE WHEN heads THEN 'header'
            WHEN field_count < 3 THEN 'too_few_fields'
            WHEN field_count > 3 THEN 'too_many_fields'
            WHEN contains(line, chr(65533)) THEN 'bad_encoding' END AS reason,
       field_count, line
FROM lines WHERE is_record AND reason IS NOT NULL"""

FEED_SCHEMA_CHECK_SQL = f"""
WITH {_LINES_CTE},
files AS (
    SELECT file_id, count(*) FILTER (is_record) AS record_count,
           coalesce(arg_min(heads, line_no) FILTER (is_record), false) AS has_header,
           bool_or(opens_with_mark) AS has_bom
    FROM lines GROUP BY file_id),
usual AS (
    SELECT file_id, field_count AS usual_fields, count(*) AS usual_records
    FROM lines WHERE is_record GROUP BY file_id, field_count
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, field_count) = 1)
SELECT file_id, record_count, usual_fields,
       record_count - coalesce(usual_records, 0) AS odd_records, has_header, has_bom,
       CASE WHEN record_count = 0 THEN 'empty' WHEN usual_fields <> 3 THEN 'wrong_layout'
            WHEN has_header THEN 'header' ELSE 'ok' END AS verdict
FROM files LEFT JOIN usual USING (file_id)"""

DETECT_FEED_DELIMITERS_SQL = f"""
WITH tried AS (
    SELECT file_id, name, place, count(*) FILTER (is_record) AS record_count,
           count(*) FILTER (is_record AND 3 = len(regexp_extract_all(
               text || mark, format('("(?:[^"]|"")*"|[^{{0}}]*)[{{0}}]', mark)))) AS fitting_records
    FROM {SPLIT_LINES},
         (VALUES (1, 'semicolon', ';'), (2, 'comma', ','), (3, 'bar', '|'), (4, 'tab', chr(9)))
         AS usual(place, name, mark)
    GROUP BY file_id, name, place)
SELECT file_id, if(fitting_records > 0, name, NULL) AS delimiter, fitting_records, record_count
FROM tried QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY -fitting_records, place) = 1"""

DELIVERY_RECONCILIATION_SQL = """
SELECT file_id, declared_lines, coalesce(n, 0) AS received_lines,
       CASE WHEN delivered_at IS NULL THEN 'unlisted'
            WHEN declared_lines IS NULL THEN 'undeclared'
            WHEN declared_lines = received_lines THEN 'complete'
            WHEN received_lines = 0 THEN 'missing'
            WHEN received_lines < declared_lines THEN 'short' ELSE 'excess' END AS status,
       delivered_at >= TIMESTAMP '2024-01-15 00:00:00' AS is_late
FROM feed_files
FULL JOIN (SELECT file_id, count(*) AS n FROM feed_lines GROUP BY file_id) USING (file_id)"""

RESENT_FILES_SQL = """
WITH files AS (
    SELECT file_id, list(line ORDER BY line_no) AS lines FROM feed_lines GROUP BY file_id)
SELECT file_id,
       first(file_id) OVER (
           PARTITION BY lines ORDER BY delivered_at NULLS LAST, file_id) AS original_file_id,
       file_id <> original_file_id AS is_resend, len(lines) AS line_count
FROM files LEFT JOIN feed_files USING (file_id)"""
