-- Secondary accounts of each owner's newest file and whether the allow-list keeps them.
WITH newest AS (
  SELECT file_id FROM broker_files WHERE feed = 'positions_secondary'
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY modified_at DESC, file_name, file_id) = 1
), sfiles AS (
  SELECT file_id, owner_id, regexp_split_to_array(content, '\r?\n') AS ls
  FROM broker_files SEMI JOIN newest USING (file_id)
), slines AS (
  SELECT file_id, owner_id, unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS line_no,
         list_transform(list_transform(regexp_extract_all(ls[1], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')), lambda n: replace(replace(regexp_replace(n, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '"', ''), '''''''', '')) AS names
  FROM sfiles
), srows AS (
  SELECT file_id, owner_id, line_no, names, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS fs
  FROM slines
  WHERE line_no >= 2 AND regexp_replace(line, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
    AND len(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)) >= 2
), sraw AS (
  SELECT file_id, owner_id, line_no,
         fs[list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'account name'), false)), true)] AS account_raw,
         fs[list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'symbol'), false)), true)] AS symbol_raw,
         list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'description'), false)), true) > 0 AS has_description, fs[list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'description'), false)), true)] AS description_raw,
         list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'quantity'), false)), true) > 0 AS has_quantity, fs[list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'quantity'), false)), true)] AS quantity_raw,
         list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'value'), false)), true) > 0 AS has_market_value, fs[list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'value'), false)), true)] AS market_value_raw,
         list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'cost basis'), false)), true) > 0 AS has_cost_basis, fs[list_position(list_transform(names, lambda n: coalesce(contains(lower(n), 'cost basis'), false)), true)] AS cost_basis_raw
  FROM srows
), kept AS (
  SELECT r.*, regexp_replace(account_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS account_name, regexp_replace(symbol_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s, h.secondary_allow
  FROM sraw r LEFT JOIN households h USING (owner_id)
  WHERE regexp_replace(account_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> '' AND NOT regexp_matches(lower(regexp_replace(account_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')), 'total|notes|\*')
), allowed AS (
  SELECT *, CASE WHEN s IS NULL OR s = '' OR s = '**' THEN 'CASH' ELSE s END AS s1 FROM kept
  WHERE secondary_allow IS NULL
     OR len(list_filter(secondary_allow, lambda e: coalesce(contains(lower(account_name), lower(e)), false))) > 0
)
SELECT DISTINCT owner_id, account_name,
       secondary_allow IS NULL
         OR len(list_filter(secondary_allow, lambda e: coalesce(contains(lower(account_name), lower(e)), false))) > 0 AS allowed
FROM kept
