-- One numbered alert table per owner: unmapped, then budget, then abnormal.
WITH cur AS (
  SELECT owner_id, export_id, file_name FROM (
    SELECT DISTINCT owner_id, export_id, file_name, exported_at FROM ledger_rows)
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY exported_at DESC, file_name, export_id) = 1
), txn AS (
  SELECT owner_id, export_id, line_no, txn_date, account, description, amount,
         CASE WHEN regexp_replace(category, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IS NULL OR regexp_replace(category, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '' THEN '(blank)'
              ELSE regexp_replace(category, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS category
  FROM ledger_rows SEMI JOIN cur USING (owner_id, export_id)
), lk AS (
  SELECT owner_id, lookup, regexp_replace(key_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS key,
         coalesce(regexp_replace(value_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '') AS value, line_no
  FROM lookup_rows
  WHERE regexp_replace(key_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY owner_id, lookup, regexp_replace(key_text, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') ORDER BY line_no DESC) = 1
), types AS (
  SELECT owner_id, key AS category, value AS txn_type FROM lk
  WHERE lookup = 'category_type' AND value <> ''
), tagged AS (
  SELECT t.*, coalesce(ty.txn_type, 'UNMAPPED') AS txn_type
  FROM txn t LEFT JOIN types ty USING (owner_id, category)
), yc AS (
  SELECT owner_id, year(txn_date) AS y, count(*) AS n FROM txn GROUP BY ALL
), mode_year AS (
  SELECT owner_id, y FROM yc
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY n DESC, y) = 1
), target AS (
  SELECT c.owner_id, c.export_id,
         CASE WHEN regexp_matches(c.file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_thru_[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(regexp_extract(c.file_name, '([0-9]{4})-[0-9]{2}-[0-9]{2}_thru_[0-9]{4}-[0-9]{2}-[0-9]{2}', 1) AS INT)
              ELSE m.y END AS target_year,
         CASE WHEN regexp_matches(c.file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_thru_[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN 'file_name' ELSE 'data' END AS source
  FROM cur c LEFT JOIN mode_year m USING (owner_id)
), ycol AS (
  SELECT owner_id, sheet, col_no, TRY_CAST(regexp_replace(cell, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS INT) AS year
  FROM budget_cells
  WHERE row_no = 1 AND col_no >= 2 AND regexp_full_match(regexp_replace(cell, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[0-9]+')
), lab AS (
  SELECT owner_id, sheet, row_no, regexp_replace(cell, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS label
  FROM budget_cells WHERE col_no = 1 AND row_no >= 2
), tot AS (
  SELECT owner_id, sheet, min(row_no) AS total_row FROM lab WHERE lower(label) = 'total' GROUP BY ALL
), lines AS (
  SELECT owner_id, sheet, CAST(row_number() OVER (PARTITION BY owner_id, sheet ORDER BY row_no) AS INT) AS line_no,
         row_no, label
  FROM lab LEFT JOIN tot USING (owner_id, sheet)
  WHERE (total_row IS NULL OR row_no < total_row) AND label IS NOT NULL AND label <> ''
), grid AS (
  SELECT l.owner_id, l.sheet, l.line_no, l.row_no, l.label, y.year,
         CASE WHEN regexp_full_match(regexp_replace(c.cell, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(coalesce(round_even(TRY_CAST(regexp_replace(c.cell, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DECIMAL(38,12)), 2), 0) AS DECIMAL(18,2))
              ELSE CAST(0 AS DECIMAL(18,2)) END AS amount
  FROM lines l JOIN ycol y USING (owner_id, sheet)
  LEFT JOIN budget_cells c ON c.owner_id = l.owner_id AND c.sheet = l.sheet AND c.row_no = l.row_no AND c.col_no = y.col_no
), totals AS (
  SELECT owner_id, sheet, year, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM grid GROUP BY ALL
), recent AS (
  SELECT owner_id, sheet, year, CAST(row_number() OVER (PARTITION BY owner_id, sheet ORDER BY year DESC) AS INT) AS recency
  FROM (SELECT DISTINCT owner_id, sheet, year FROM ycol)
  QUALIFY recency <= 5
), years AS (
  SELECT DISTINCT owner_id, year FROM recent WHERE sheet IN ('Expense', 'Income')
), flow AS (
  SELECT y.owner_id, y.year,
         CAST(coalesce((SELECT t.total FROM recent r JOIN totals t USING (owner_id, sheet, year)
                        WHERE r.owner_id = y.owner_id AND r.year = y.year AND r.sheet = 'Income'), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce((SELECT t.total FROM recent r JOIN totals t USING (owner_id, sheet, year)
                        WHERE r.owner_id = y.owner_id AND r.year = y.year AND r.sheet = 'Expense'), 0) AS DECIMAL(18,2)) AS expense
  FROM years y
), cash AS (
  SELECT owner_id, year, income, expense, CAST(income - expense AS DECIMAL(18,2)) AS net,
         CASE WHEN income > 0 THEN 100.0 * (income - expense)::DOUBLE / income::DOUBLE ELSE 0.0 END AS savings_rate
  FROM flow
), aliases AS (
  SELECT owner_id, key AS category, value AS alias FROM lk WHERE lookup = 'budget_alias'
), cat_totals AS (
  SELECT owner_id, txn_type, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
  FROM tagged WHERE txn_type IN ('Expense', 'Income') GROUP BY ALL
), by_key AS (
  SELECT owner_id, sheet, lower(label) AS k, min(line_no) AS m_line, arg_min(label, line_no) AS m_label
  FROM lines GROUP BY ALL
), others AS (
  SELECT owner_id, sheet, min(line_no) AS o_line FROM lines WHERE label = 'Others' GROUP BY ALL
), resolved AS (
  SELECT t.owner_id, t.txn_type, t.category, t.total,
         CASE WHEN a.alias IS NOT NULL THEN (CASE WHEN b.m_line IS NOT NULL THEN 'alias' ELSE 'dropped' END)
              WHEN b.m_line IS NOT NULL THEN 'name'
              WHEN o.o_line IS NOT NULL THEN 'others' ELSE 'dropped' END AS route,
         b.m_line, b.m_label, o.o_line
  FROM cat_totals t
  LEFT JOIN aliases a USING (owner_id, category)
  LEFT JOIN by_key b ON b.owner_id = t.owner_id AND b.sheet = t.txn_type
       AND b.k = lower(regexp_replace(coalesce(a.alias, t.category), '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))
  LEFT JOIN others o ON o.owner_id = t.owner_id AND o.sheet = t.txn_type
), routed AS (
  SELECT owner_id, txn_type, category, total, route,
         CASE WHEN route IN ('alias', 'name') THEN m_label WHEN route = 'others' THEN 'Others' END AS budget_line,
         CAST(CASE WHEN route IN ('alias', 'name') THEN m_line WHEN route = 'others' THEN o_line END AS INT) AS line_no
  FROM resolved
), rollup AS (
  SELECT l.owner_id, l.sheet, l.line_no, l.label, tg.target_year,
         CAST(coalesce(CASE WHEN l.sheet = 'Expense' THEN -s.routed ELSE s.routed END, 0) AS DECIMAL(18,2)) AS amount
  FROM lines l JOIN target tg USING (owner_id)
  LEFT JOIN (SELECT owner_id, txn_type AS sheet, line_no, sum(total) AS routed FROM routed
             WHERE line_no IS NOT NULL GROUP BY ALL) s USING (owner_id, sheet, line_no)
  WHERE l.sheet IN ('Expense', 'Income')
), unmapped AS (
  SELECT owner_id, category, count(*) AS txn_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
  FROM tagged WHERE txn_type = 'UNMAPPED' GROUP BY ALL
), unmatched AS (
  SELECT owner_id, txn_type, category, total, route FROM routed WHERE route IN ('others', 'dropped')
), thr AS (
  SELECT owner_id, category, txn_type, count(*) AS txn_count, median(abs(amount)::DOUBLE) AS median_abs
  FROM tagged WHERE txn_type IN ('Expense', 'Income') GROUP BY ALL
), thresholds AS (
  SELECT *, CASE WHEN txn_count >= 5 AND median_abs IS NOT NULL THEN greatest(8 * median_abs, 2000.0) ELSE 2000.0 END AS threshold
  FROM thr
), abnormal AS (
  SELECT t.owner_id, t.txn_date, t.account, t.description, t.category, t.txn_type, t.amount,
         '|Amount| exceeds normal range for "' || t.category || '" (threshold $' || format('{:,.0f}', h.threshold) || ')' AS reason,
         row_number() OVER (PARTITION BY t.owner_id ORDER BY abs(t.amount) DESC, t.txn_date, t.line_no) AS rnk
  FROM tagged t JOIN thresholds h USING (owner_id, category)
  WHERE abs(t.amount) > h.threshold
), counts AS (
  SELECT o.owner_id,
         (SELECT count(*) FROM unmapped u WHERE u.owner_id = o.owner_id) AS nu,
         (SELECT count(*) FROM unmatched b WHERE b.owner_id = o.owner_id) AS nb
  FROM (SELECT owner_id FROM unmapped UNION SELECT owner_id FROM unmatched UNION SELECT owner_id FROM abnormal) o
), feed AS (
  SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY category) AS seq, 'unmapped' AS kind,
         NULL::VARCHAR AS txn_type, category, txn_count, total AS amount, NULL::DATE AS txn_date,
         NULL::VARCHAR AS account, NULL::VARCHAR AS description, NULL::VARCHAR AS reason, NULL::VARCHAR AS route
  FROM unmapped
  UNION ALL
  SELECT b.owner_id, c.nu + row_number() OVER (PARTITION BY b.owner_id ORDER BY CASE b.txn_type WHEN 'Expense' THEN 0 ELSE 1 END, b.category),
         'budget', b.txn_type, b.category, NULL, b.total, NULL, NULL, NULL, NULL, b.route
  FROM unmatched b JOIN counts c USING (owner_id)
  UNION ALL
  SELECT a.owner_id, c.nu + c.nb + a.rnk, 'abnormal', a.txn_type, a.category, NULL, a.amount, a.txn_date,
         a.account, a.description, a.reason, NULL
  FROM abnormal a JOIN counts c USING (owner_id)
)
SELECT owner_id, CAST(seq AS INT) AS seq, kind, txn_type, category, txn_count, CAST(amount AS DECIMAL(18,2)) AS amount,
       txn_date, account, description, reason, route
FROM feed
