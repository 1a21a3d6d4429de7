-- Expected income per household, symbol and unified account.
WITH pfiles AS (
  SELECT file_id, owner_id, regexp_split_to_array(content, '\r?\n') AS ls FROM broker_files WHERE feed = 'positions_primary'
), plines AS (
  SELECT file_id, owner_id, regexp_replace(l, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS line, line_no FROM (
    SELECT file_id, owner_id, unnest(ls) AS l, unnest(generate_series(1, len(ls))) AS line_no FROM pfiles)
), marked AS (
  SELECT *,
    last_value(CASE WHEN line <> '' AND NOT starts_with(line, '"') AND contains(line, '...')
                    THEN regexp_replace(split_part(line, '...', 1), '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END IGNORE NULLS)
      OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS account_name,
    last_value(CASE WHEN contains(line, '"Symbol"') THEN line END IGNORE NULLS)
      OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS header,
    max(CASE WHEN line <> '' AND NOT starts_with(line, '"') AND contains(line, '...') THEN 1 END)
      OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_account
  FROM plines
), prow AS (
  SELECT file_id, owner_id, line_no, account_name, list_transform(regexp_extract_all(header, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS names, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS fs
  FROM marked
  WHERE starts_with(line, '"') AND NOT contains(line, '"Symbol"') AND header IS NOT NULL AND seen_account = 1
), praw AS (
  SELECT file_id, owner_id, line_no, account_name,
         fs[list_position(names, 'Symbol')] AS symbol,
         fs[list_position(names, 'Description')] AS description,
         list_position(names, 'Qty (Quantity)') > 0 AS has_quantity, fs[list_position(names, 'Qty (Quantity)')] AS quantity_raw,
         list_position(names, 'Mkt Val (Market Value)') > 0 AS has_market_value, fs[list_position(names, 'Mkt Val (Market Value)')] AS market_value_raw,
         list_position(names, 'Cost Basis') > 0 AS has_cost_basis, fs[list_position(names, 'Cost Basis')] AS cost_basis_raw
  FROM prow
), newest_p AS (
  SELECT file_id FROM broker_files WHERE feed = 'positions_primary'
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY modified_at DESC, file_name, file_id) = 1
), primary_pos AS (
SELECT owner_id, file_id, line_no, account_name,
       CASE WHEN symbol = 'Cash & Cash Investments' THEN 'CASH' ELSE symbol END AS symbol,
       coalesce(description, '') AS description,
       coalesce(CASE WHEN quantity_raw IS NULL THEN NULL WHEN regexp_replace(CASE WHEN regexp_full_match(regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') IN ('', '-') THEN CAST(0 AS DECIMAL(18,6)) WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CAST(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,6)) END, 0) AS quantity,
       coalesce(CASE WHEN market_value_raw IS NULL THEN NULL WHEN regexp_replace(CASE WHEN regexp_full_match(regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') IN ('', '-') THEN CAST(0 AS DECIMAL(18,2)) WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CAST(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END, 0) AS market_value,
       CASE WHEN cost_basis_raw IS NULL THEN NULL WHEN regexp_replace(CASE WHEN regexp_full_match(regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') IN ('', '-') THEN CAST(0 AS DECIMAL(18,2)) WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CAST(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END AS cost_basis
FROM praw SEMI JOIN newest_p USING (file_id)
WHERE symbol IS NULL OR symbol <> 'Positions Total'

), newest_s AS (
  SELECT file_id FROM broker_files WHERE feed = 'positions_secondary'
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY modified_at DESC, file_name, file_id) = 1
), sfiles AS (
  SELECT file_id, owner_id, regexp_split_to_array(content, '\r?\n') AS ls
  FROM broker_files SEMI JOIN newest_s USING (file_id)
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
), secondary_pos AS (
SELECT owner_id, file_id, line_no, account_name,
       CASE WHEN regexp_matches(lower(s1), 'cash|core|vteb|xx') THEN 'CASH' ELSE s1 END AS symbol,
       CASE WHEN has_description THEN coalesce(regexp_replace(description_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '')
            ELSE CASE WHEN regexp_matches(lower(s1), 'cash|core|vteb|xx') THEN 'CASH' ELSE s1 END END AS description,
       CAST(CASE WHEN has_quantity THEN coalesce(CASE WHEN quantity_raw IS NULL THEN NULL WHEN regexp_replace(CASE WHEN regexp_full_match(regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') IN ('', '-') THEN CAST(0 AS DECIMAL(18,6)) WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CAST(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(quantity_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,6)) END, 0) ELSE 0 END AS DECIMAL(18,6)) AS quantity,
       CAST(CASE WHEN has_market_value THEN coalesce(CASE WHEN market_value_raw IS NULL THEN NULL WHEN regexp_replace(CASE WHEN regexp_full_match(regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') IN ('', '-') THEN CAST(0 AS DECIMAL(18,2)) WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CAST(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(market_value_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END, 0) ELSE 0 END AS DECIMAL(18,2)) AS market_value,
       CAST(CASE WHEN has_cost_basis THEN CASE WHEN cost_basis_raw IS NULL THEN NULL WHEN regexp_replace(CASE WHEN regexp_full_match(regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') IN ('', '-') THEN CAST(0 AS DECIMAL(18,2)) WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CAST(regexp_replace(CASE WHEN regexp_full_match(regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\(.*\)') THEN '-' || regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')[2:-2] ELSE regexp_replace(cost_basis_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[$,]', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END ELSE 0 END AS DECIMAL(18,2)) AS cost_basis
FROM allowed
WHERE NOT contains(lower(s1), 'pending')

), ifiles AS (
  SELECT file_id, owner_id, regexp_split_to_array(content, '\r?\n') AS ls FROM broker_files WHERE feed = 'income_primary'
), ilines AS (
  SELECT file_id, owner_id, unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS line_no,
         list_transform(list_transform(regexp_extract_all(ls[2], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')), lambda n: regexp_replace(n, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS names
  FROM ifiles
), irows AS (
  SELECT file_id, owner_id, line_no, names, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS fs
  FROM ilines WHERE line_no >= 3 AND regexp_replace(line, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
), iraw AS (
  SELECT file_id, owner_id, line_no,
         fs[list_position(names, 'Symbol')] AS symbol_raw,
         fs[list_position(names, 'Account Name')] AS account_raw,
         fs[list_position(names, 'Transaction Amount')] AS amount_raw
  FROM irows
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount_raw, '[$,]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(regexp_replace(amount_raw, '[$,]', '', 'g') AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS value
  FROM iraw
), newest_i AS (
  SELECT file_id FROM broker_files WHERE feed = 'income_primary'
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY modified_at DESC, file_name, file_id) = 1
), income AS (
SELECT owner_id, file_id, line_no,
       CASE WHEN symbol_raw IN ('NO NUMBER', 'NO NUMB') THEN 'CASH' ELSE symbol_raw END AS symbol,
       regexp_replace(account_raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS account_name, value AS amount
FROM parsed SEMI JOIN newest_i USING (file_id)

), acct_income AS (
  SELECT owner_id, symbol, replace(replace(lower(account_name), ' ', ''), '_', '') AS account_key,
         CAST(sum(amount) AS DECIMAL(18,2)) AS annual_income
  FROM income WHERE symbol IS NOT NULL AND symbol <> '' AND account_name IS NOT NULL AND account_name <> ''
  GROUP BY ALL
), keyed AS (
  SELECT *, replace(replace(lower(account_name), ' ', ''), '_', '') AS account_key FROM primary_pos
), attached AS (
  SELECT k.owner_id, k.file_id, k.line_no, k.account_name, k.symbol, k.description, k.quantity,
         k.market_value, k.cost_basis,
         CAST(CASE WHEN k.line_no = min(k.line_no) OVER (PARTITION BY k.owner_id, k.symbol, k.account_key)
                   THEN coalesce(a.annual_income, 0) ELSE 0 END AS DECIMAL(18,6)) AS annual_income
  FROM keyed k LEFT JOIN acct_income a USING (owner_id, symbol, account_key)
), yields AS (
  SELECT owner_id, symbol, CAST(sum(market_value) AS DECIMAL(18,2)) AS market_value,
         CAST(sum(annual_income) AS DECIMAL(18,6)) AS annual_income,
         CASE WHEN sum(market_value) > 0 THEN sum(annual_income)::DOUBLE / sum(market_value)::DOUBLE ELSE 0.0 END AS yield
  FROM attached GROUP BY ALL
), estimated AS (
  SELECT s.*, CAST(round_even(s.market_value::DOUBLE * coalesce(y.yield, CASE WHEN s.symbol = 'CASH' THEN 0.03 ELSE 0.0 END), 6)
                   AS DECIMAL(18,6)) AS annual_income
  FROM secondary_pos s LEFT JOIN yields y
    ON y.owner_id = s.owner_id AND y.symbol = CASE WHEN s.symbol = 'CASH' THEN 'SWVXX' ELSE s.symbol END
), consolidated AS (
  SELECT owner_id, symbol, account_name, coalesce(description, '') AS description,
         CAST(sum(quantity) AS DECIMAL(18,6)) AS quantity, CAST(sum(market_value) AS DECIMAL(18,2)) AS market_value,
         CAST(sum(coalesce(cost_basis, market_value)) AS DECIMAL(18,2)) AS cost_basis,
         CAST(sum(annual_income) AS DECIMAL(18,6)) AS annual_income
  FROM (SELECT owner_id, symbol, account_name, description, quantity, market_value, cost_basis, annual_income FROM attached
        UNION ALL
        SELECT owner_id, symbol, account_name, description, quantity, market_value, cost_basis, annual_income FROM estimated)
  GROUP BY owner_id, symbol, account_name, coalesce(description, '')
), alloc_lk AS (
  SELECT owner_id, regexp_replace(key_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS symbol, coalesce(regexp_replace(value_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS raw
  FROM lookup_rows WHERE lookup = 'allocation' AND regexp_replace(key_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY owner_id, regexp_replace(key_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') ORDER BY line_no DESC) = 1
), labels AS (
  SELECT owner_id, symbol, raw, nullif(nullif(array_to_string(list_transform(regexp_extract_all(regexp_replace(raw, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '(\p{L}+|[^\p{L}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), ''), 'Nan'), '') AS label FROM alloc_lk
), required AS (
  SELECT owner_id FROM (SELECT DISTINCT owner_id, feed FROM broker_files WHERE feed IN ('positions_primary', 'income_primary'))
  GROUP BY owner_id HAVING count(*) = 2
), holdings AS (
  SELECT c.owner_id, c.symbol, c.description,
         CASE WHEN c.symbol = 'CASH' THEN 'Bond' ELSE coalesce(l.label, 'Other/Unmapped') END AS allocation,
         c.account_name,
         CASE WHEN contains(lower(c.account_name), 'ira') THEN 'IRA' WHEN contains(lower(c.account_name), 'roth') THEN 'Roth'
              WHEN contains(lower(c.account_name), 'pension') THEN 'IRA' ELSE 'Investment' END AS account_type,
         c.quantity, c.market_value, c.cost_basis, c.annual_income
  FROM consolidated c SEMI JOIN required USING (owner_id)
  LEFT JOIN labels l ON l.owner_id = c.owner_id AND l.symbol = c.symbol
)
SELECT owner_id, symbol, account_key, annual_income FROM acct_income
