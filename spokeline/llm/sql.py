"""Reference DuckDB SQL for selected corpus queries. Tests compare the Spark results against it."""

JACCARD_COMPONENTS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), shingles AS (
        SELECT DISTINCT doc_id,
               concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
                         lead(word, 4) OVER text) AS shingle
        FROM words
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 4, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT source, target
        FROM (SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle)
              GROUP BY ALL)
        JOIN sizes a ON a.doc_id = source
        JOIN sizes b ON b.doc_id = target
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
    ), reachable AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT doc_id, target FROM reachable JOIN links ON source = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM payloads
"""
