"""DuckDB reference SQL that defines the expected results of selected corpus queries."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT true AS is_document, doc_id AS id, text FROM documents
        UNION ALL SELECT false, item_id, text FROM benchmark
    )
), places AS (
    SELECT is_document, id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_document, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM places
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE NOT is_document AND len(run) = least(13, n_words)
), passages AS (
    SELECT id, place, width, run[:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON len(run) >= width
    WHERE is_document
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::TEXT))) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS hit
        FROM passages JOIN windows USING (run)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE is_document
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id) = 1 AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents
)
WINDOW copies AS (PARTITION BY normal)
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL)
            AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
