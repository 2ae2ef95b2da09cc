"""Brute-force DuckDB reference SQL for the deduplication queries. Assumes ``documents`` has unique ids."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
                     lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
common AS (
    SELECT own.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles own JOIN shingles other ON own.shingle = other.shingle AND own.doc_id != other.doc_id
    GROUP BY ALL
),
links AS (
    SELECT common.doc_id, partner
    FROM common JOIN sizes own ON own.doc_id = common.doc_id JOIN sizes other ON other.doc_id = partner
    WHERE 100 * shared >= 75 * (own.n_shingles + other.n_shingles - shared)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id,
       coalesce(n_shingles, 0) AS n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id)
"""
