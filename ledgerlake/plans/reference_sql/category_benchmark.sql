-- Household spend per category and month across households.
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
), spend AS (
  SELECT owner_id, category, date_trunc('month', txn_date)::DATE AS month_start, -sum(amount) AS spend
  FROM tagged WHERE txn_type = 'Expense' AND amount IS NOT NULL GROUP BY ALL
)
SELECT category, month_start, count(*) AS households, CAST(sum(spend) AS DECIMAL(18,2)) AS total_spend,
       median(spend::DOUBLE) AS median_spend
FROM spend GROUP BY ALL
