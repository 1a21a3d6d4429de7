-- The value most owners chose for each category and symbol that an owner has not mapped.
WITH choices AS MATERIALIZED (
  SELECT owner_id, lookup AS kind, lower(key) AS k, value FROM {{read_lookups}} WHERE lookup = 'category_type' AND value <> ''
  UNION SELECT owner_id, 'allocation', lower(symbol), label FROM {{allocation_labels}} WHERE label IS NOT NULL
), ranked AS (
  SELECT kind, k, value, count(*) AS votes FROM choices GROUP BY kind, k, value
  QUALIFY row_number() OVER (PARTITION BY kind, k ORDER BY votes DESC, value) = 1
), voters AS (
  SELECT kind, k, count(DISTINCT owner_id) AS voters FROM choices GROUP BY ALL
), items AS (
  SELECT owner_id, 'category_type' AS kind, category AS item FROM {{unmapped_categories}}
  UNION ALL SELECT DISTINCT owner_id, 'allocation', symbol FROM {{attach_allocation}} WHERE allocation = 'Other/Unmapped'
)
SELECT owner_id, i.kind, item, value AS suggestion, coalesce(votes, 0) AS votes, coalesce(voters, 0) AS voters
FROM items i LEFT JOIN ranked r ON r.kind = i.kind AND r.k = lower(item) LEFT JOIN voters v ON v.kind = i.kind AND v.k = lower(item)
