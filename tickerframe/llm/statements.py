"""DuckDB SQL reference implementations of selected corpus queries, used by the tests to check query results."""

EXACT_DUPLICATE_GROUPS = r"""
SELECT
    doc_id,
    min(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = min(doc_id) OVER same_text AS kept,
    sha256(text) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
WINDOW same_text AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
words AS MATERIALIZED (
    SELECT doc_id, item_id, text_no, len(found) AS size, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT doc_id, item_id, row_number() OVER () AS text_no, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS found
        FROM texts
    )
),
passages AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER next_words AS passage
    FROM words
    WINDOW next_words AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + 13)) AS place
    FROM passages doc JOIN passages item USING (passage)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.place + 12 <= item.size
    UNION ALL
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + item.size))
    FROM passages doc JOIN passages item ON doc.word = item.word AND starts_with(doc.passage, item.passage)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.place = 1 AND item.size < 13
),
counts AS (
    SELECT
        doc_id,
        (SELECT count(*) FROM words WHERE words.doc_id = documents.doc_id) AS n_words,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM documents LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counts
"""
