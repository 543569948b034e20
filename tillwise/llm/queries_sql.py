"""Independent DuckDB reference implementations of the corpus queries that SQL can express."""

LINE_DEDUP = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
windows AS (
    SELECT doc_id, number, list(line) OVER ahead AS members FROM lines
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
repeats AS (
    SELECT doc_id, number FROM windows
    WHERE len(members) = 3 AND regexp_matches(array_to_string(members, ''), '[^ \t-\r]')
    QUALIFY row_number() OVER (PARTITION BY members ORDER BY doc_id, number) > 1
),
removed AS (SELECT DISTINCT doc_id, number + unnest([0, 1, 2]) AS number, 1 AS cut FROM repeats)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (cut IS NULL), '')
       END AS text,
       count(line) AS n_lines, count(cut) AS n_removed_lines
FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2])
         FOR i IN generate_series(1, greatest(len(words) - 2, 1))]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""
