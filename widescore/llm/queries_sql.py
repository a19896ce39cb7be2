"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
), item_shingles AS (
    SELECT DISTINCT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM items
), sizes AS (
    SELECT item_id, count(*) AS n_item_shingles FROM item_shingles GROUP BY item_id
), texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words,
           unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM texts
)
SELECT doc_id, item_id, count(*) AS n_shared, n_item_shingles, n_shared / n_item_shingles AS containment
FROM shingles JOIN item_shingles USING (shingle) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, n_item_shingles
HAVING 100 * n_shared >= 80 * n_item_shingles
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
           strlen(payload) >= 1000 AS is_large
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_large AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_large AND page_id < last_id THEN last_id END AS refers_to
FROM payloads
"""
