-- Stripped key/value lookups; rows with an empty key dropped; the greatest line_no wins.
WITH s AS (
  SELECT owner_id, lookup, line_no,
         regexp_replace(key_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS key,
         coalesce(regexp_replace(value_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS value
  FROM lookup_rows
)
SELECT owner_id, lookup, key, value, line_no FROM s
WHERE key IS NOT NULL AND key <> ''
QUALIFY row_number() OVER (PARTITION BY owner_id, lookup, key ORDER BY line_no DESC) = 1
