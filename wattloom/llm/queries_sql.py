"""DuckDB reference queries for the two similarity groupings, using brute-force all-pairs comparison."""

_COMPONENTS_CTE = """
reach(node, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT node, b FROM reach JOIN links ON other = a
),
components AS (SELECT node AS id, min(other) AS component_id FROM reach GROUP BY node)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) s
    FROM split WHERE len(words) > 0
),
items AS (SELECT id, count(s) AS n FROM split LEFT JOIN shingles USING (id) GROUP BY id),
overlapping AS (SELECT x.id AS a, y.id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM overlapping JOIN items x ON x.id = a JOIN items y ON y.id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
),{_COMPONENTS_CTE}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM items JOIN components USING (id)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.95
),{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""
