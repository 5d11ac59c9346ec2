"""All-pairs reference implementations of the `queries` jobs that can be expressed in DuckDB SQL."""


def _build_reachability_cte(nodes_table: str) -> str:
    return f"""reached(node, other) AS (
    SELECT node, node FROM {nodes_table}
    UNION SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other)"""


GROUP_SIMILAR_EMBEDDINGS_SQL = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id AS node, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS (
    SELECT a.node, b.node AS other FROM usable a JOIN usable b USING (label)
    WHERE a.node <> b.node AND CASE WHEN len(a.vector) = len(b.vector)
                                    THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
{_build_reachability_cte("vectors")}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE links.node = reached.node) AS n_links,
       min(other) AS component_id, node = min(other) AS kept
FROM reached GROUP BY node"""

GROUP_NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS node, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT node, concat_ws(' ', word, next) AS shingle
    FROM (SELECT node, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next FROM texts)
    WHERE next IS NOT NULL OR n = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles),
links AS (
    SELECT a.node, b.node AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_build_reachability_cte("texts")}
SELECT node AS doc_id, (SELECT count(*) FROM sized WHERE sized.node = reached.node) AS n_shingles,
       min(other) AS component_id, node = min(other) AS kept
FROM reached GROUP BY node"""
