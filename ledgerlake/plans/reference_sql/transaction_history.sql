-- Every line of the newest export of each year an owner has exports for.
WITH by_year AS (
  SELECT owner_id, export_id, file_name, exported_at, year(txn_date) AS y, count(*) AS n FROM ledger_rows GROUP BY ALL
), files AS (
  SELECT owner_id, export_id, file_name, exported_at,
         CAST(coalesce(nullif(regexp_extract(file_name, '([0-9]{4})-[0-9]{2}-[0-9]{2}_thru_[0-9]{4}-[0-9]{2}-[0-9]{2}', 1), ''), CAST(y AS VARCHAR)) AS INT) AS report_year
  FROM by_year QUALIFY row_number() OVER (PARTITION BY owner_id, export_id, file_name, exported_at ORDER BY n DESC, y) = 1
), kept AS (
  SELECT owner_id, export_id, report_year FROM files
  QUALIFY row_number() OVER (PARTITION BY owner_id, report_year ORDER BY exported_at DESC, file_name, export_id) = 1
), cleaned AS (
  SELECT r.* EXCLUDE (category), report_year,
         coalesce(nullif(regexp_replace(category, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ''), '(blank)') AS category
  FROM ledger_rows r JOIN kept USING (owner_id, export_id)
)
SELECT c.owner_id, report_year, export_id, c.line_no, txn_date, account, description, category, coalesce(nullif(l.value, ''), 'UNMAPPED') AS txn_type, amount
FROM cleaned c LEFT JOIN {{read_lookups}} l ON l.lookup = 'category_type' AND l.owner_id = c.owner_id AND l.key = c.category
