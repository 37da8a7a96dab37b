"""Brute-force DuckDB reference queries for the jobs that can be expressed in SQL."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlaps_of AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared
    FROM shingles l JOIN shingles r USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM overlaps_of JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared >= 75 * (l.n + r.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""

BENCHMARK_OVERLAP = r"""
WITH
texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)),
windows AS (
    SELECT id AS item_id, least(len(w), 13) AS n,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(len(w) - 11, 2))]) AS s
    FROM texts WHERE is_item AND len(w) > 0),
runs AS (
    SELECT id, n, unnest(range(1, len(w) - n + 2)) AS first_word,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS s
    FROM texts JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w) WHERE NOT is_item),
hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
    FROM runs JOIN windows USING (s, n)),
totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item) AS found,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""
