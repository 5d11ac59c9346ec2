"""DuckDB SQL equivalents of the jobs in `names` that can be expressed in SQL."""

from smeltery.plans.register_sql import (
    cleaned_subquery,
    to_alphanumeric,
    region,
    silver,
)

_NAMED_ROWS = f"""(
    SELECT * FROM {cleaned_subquery("municipios_raw")} WHERE municipio_name <> '' AND region <> 'UNKNOWN')"""

_PLAIN_NAME = f"nullif({to_alphanumeric('municipio_name')}, '')"

SHARED_NAMES_SQL = f"""
SELECT municipio_name, count(DISTINCT state)::INTEGER AS state_count,
       count(DISTINCT municipio_id) AS id_count,
       string_agg(DISTINCT state, ',' ORDER BY state) AS states
FROM {_NAMED_ROWS} WHERE municipio_id <> 9999999 GROUP BY municipio_name HAVING state_count >= 2"""

RECOVER_MISSING_IDS_SQL = f"""
WITH lost AS (
    SELECT municipio_name, state, {_PLAIN_NAME} AS plain, count(*) AS row_count
    FROM {cleaned_subquery("municipios_loads")}
    WHERE municipio_id IS NULL OR municipio_id = 9999999 GROUP BY ALL),
delivered AS (
    SELECT DISTINCT state, {_PLAIN_NAME} AS plain, municipio_id AS id
    FROM {_NAMED_ROWS} WHERE municipio_id <> 9999999)
SELECT municipio_name, state, row_count, count(id) AS candidates,
       CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       if(candidates = 1, min(id), NULL) AS municipio_id
FROM lost LEFT JOIN delivered USING (state, plain) GROUP BY municipio_name, state, row_count"""

NEAR_DUPLICATE_NAMES_SQL = f"""
WITH spellings AS (SELECT state, municipio_name AS word, count(*) AS n FROM {_NAMED_ROWS} GROUP BY ALL),
cuts AS (
    SELECT state, word, left(word, place - 1) AS head, word[place] AS letter,
           substr(word, place + 1) AS tail
    FROM (SELECT *, unnest(generate_series(1, length(word))) AS place FROM spellings)),
edited AS (
    SELECT state, word, head || tail AS other FROM cuts
    UNION SELECT state, word, head || left(tail, 1) || letter || substr(tail, 2) FROM cuts
    UNION SELECT state, a.word, b.word FROM cuts a JOIN cuts b USING (state, head, tail))
SELECT DISTINCT e.state, a.word AS name_a, b.word AS name_b, a.n AS rows_a, b.n AS rows_b
FROM edited e
JOIN spellings a ON a.state = e.state AND a.word = least(e.word, other)
JOIN spellings b ON b.state = e.state AND b.word = greatest(e.word, other)
WHERE e.word <> other"""

DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT municipio_id AS a,
           min(municipio_id) OVER (PARTITION BY municipio_name, state) AS b
    FROM {_NAMED_ROWS} WHERE municipio_id <> 9999999),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(municipio_id, origin) AS (
    SELECT municipio_id, municipio_id FROM {cleaned_subquery("municipios_raw")} WHERE municipio_id <> 9999999
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = municipio_id WHERE origin < b)
SELECT municipio_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY municipio_id"""

REPAIR_STATES_SQL = f"""
WITH delivered AS {silver("municipios_raw")},
agreed AS (
    SELECT municipio_id, min(state) AS same_id FROM delivered
    WHERE region <> 'UNKNOWN' AND municipio_id <> 9999999
    GROUP BY municipio_id HAVING count(DISTINCT state) = 1),
unplaced AS (
    SELECT municipio_id, municipio_name, state, count(*) AS row_count,
           regexp_replace(strip_accents(state), '[^A-Z0-9]', '', 'g') AS respelled,
           regexp_replace(strip_accents(municipio_name), '[^A-Z0-9]', '', 'g') AS swapped
    FROM delivered WHERE region = 'UNKNOWN' GROUP BY municipio_id, municipio_name, state)
SELECT municipio_id, municipio_name, state, row_count,
       CASE WHEN {region("respelled")} <> 'UNKNOWN' THEN 'respelled'
            WHEN {region("swapped")} <> 'UNKNOWN' THEN 'swapped'
            WHEN same_id IS NOT NULL THEN 'same_id' ELSE 'none' END AS repair,
       CASE repair WHEN 'respelled' THEN respelled WHEN 'swapped' THEN swapped
                   ELSE same_id END AS repaired_state
FROM unplaced LEFT JOIN agreed USING (municipio_id)"""
