-- Newest export per owner: latest exported_at, then smallest file_name, then smallest export_id.
WITH files AS (
  SELECT owner_id, export_id, file_name, exported_at, count(*) AS line_count
  FROM ledger_rows GROUP BY ALL
)
SELECT owner_id, export_id, file_name, exported_at, line_count
FROM files
QUALIFY row_number() OVER (PARTITION BY owner_id
                           ORDER BY exported_at DESC, file_name, export_id) = 1
