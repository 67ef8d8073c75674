"""DuckDB SQL reference implementations of selected corpus queries, used by the tests."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW equal_texts AS (PARTITION BY normalised)
"""

ARCHIVE_RECORD_TYPES_SQL = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, payload, max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
