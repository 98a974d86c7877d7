-- The groups of documents whose texts are equal once white space is normalised.
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    doc_id = min(doc_id) OVER equal_texts AS kept,
    sha256(text) AS text_sha256
FROM texts
WINDOW equal_texts AS (PARTITION BY text)
