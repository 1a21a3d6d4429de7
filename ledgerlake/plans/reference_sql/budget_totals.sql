-- Sheet total per year recomputed from the lines.
WITH ycol AS (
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
)
SELECT owner_id, sheet, year, total FROM totals
