-- Groups of documents whose texts agree after lower-casing A-Z; the largest id of each stays.
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY content) AS kept,
       sha256(content) AS text_sha256
FROM normalised
