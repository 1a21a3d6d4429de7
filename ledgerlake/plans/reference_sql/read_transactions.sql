-- Rows of each owner's current export; category stripped, null/empty -> '(blank)'.
WITH cur AS (
  SELECT owner_id, export_id FROM (
    SELECT DISTINCT owner_id, export_id, file_name, exported_at FROM ledger_rows)
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY exported_at DESC, file_name, export_id) = 1
), clean AS (
  SELECT l.*, regexp_replace(category, '^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS cat
  FROM ledger_rows l SEMI JOIN cur USING (owner_id, export_id)
)
SELECT owner_id, export_id, line_no, txn_date, account, description,
       CASE WHEN cat IS NULL OR cat = '' THEN '(blank)' ELSE cat END AS category, amount
FROM clean
