"""DuckDB SQL reference implementations of selected queries, used to verify results in tests.

They are written for clarity and are only suitable for small tables.
"""

from landloom.llm.url_filter import BLOCKED_HOST_WORDS

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 4], ' ')
        FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS linked_id
    FROM (SELECT * FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (SELECT * FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached (origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT origin, linked_id FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, coalesce(n_shingles, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM reached LEFT JOIN sizes ON origin = sizes.doc_id
GROUP BY origin, n_shingles
"""

URL_VERDICTS = f"""
WITH rules (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        list_has_any(regexp_extract_all(host, '[a-z0-9]+'), {BLOCKED_HOST_WORDS}) AS is_unwanted
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
    coalesce(verdict, if(is_unwanted, 'block', 'allow')) AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
