-- Start year of a YYYY-MM-DD_thru_YYYY-MM-DD file name, else the most frequent row year.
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
)
SELECT owner_id, export_id, target_year, source FROM target
