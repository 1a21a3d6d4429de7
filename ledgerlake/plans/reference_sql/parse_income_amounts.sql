-- Every amount of every income file; unreadable text is zero.
WITH files AS (
  SELECT file_id, owner_id, regexp_split_to_array(content, '\r?\n') AS ls FROM broker_files WHERE feed = 'income_primary'
), lines AS (
  SELECT file_id, owner_id, unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS line_no,
         list_transform(list_transform(regexp_extract_all(ls[2], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')), lambda n: regexp_replace(n, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS names
  FROM files
), rows AS (
  SELECT file_id, owner_id, line_no, names, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS fs
  FROM lines WHERE line_no >= 3 AND regexp_replace(line, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
), raw AS (
  SELECT file_id, owner_id, line_no,
         fs[list_position(names, 'Symbol')] AS symbol_raw,
         fs[list_position(names, 'Account Name')] AS account_raw,
         fs[list_position(names, 'Transaction Amount')] AS amount_raw
  FROM rows
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount_raw, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(regexp_replace(amount_raw, '[$,]', '', 'g') AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS value
  FROM raw
)
SELECT file_id, line_no, amount_raw AS raw, value FROM parsed
