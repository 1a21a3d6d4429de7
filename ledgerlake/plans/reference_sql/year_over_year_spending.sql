-- Spending per category up to the same day of this year and of last year.
WITH h AS MATERIALIZED (SELECT *, strftime(txn_date, '%m-%d') AS md, year(txn_date) AS y FROM {{transaction_history}}
), newest AS (
  SELECT owner_id, max(report_year) AS year FROM h GROUP BY owner_id
), span AS (
  SELECT owner_id, year, least(a.last, b.last) AS through
  FROM newest
  JOIN (SELECT owner_id, report_year AS year, max(md) AS last FROM h WHERE y = report_year GROUP BY ALL) a USING (owner_id, year)
  JOIN (SELECT owner_id, report_year + 1 AS year, max(md) AS last FROM h WHERE y = report_year GROUP BY ALL) b USING (owner_id, year)
), sums AS (
  SELECT owner_id, category, year, through,
         -coalesce(sum(amount) FILTER (y = year), 0) AS spend, -coalesce(sum(amount) FILTER (y = year - 1), 0) AS prior_spend
  FROM h JOIN span USING (owner_id)
  WHERE txn_type = 'Expense' AND amount IS NOT NULL AND report_year IN (year, year - 1) AND y IN (year, year - 1) AND md <= through
  GROUP BY ALL
)
SELECT *, spend - prior_spend AS change, CASE WHEN prior_spend > 0 THEN 100.0 * (spend - prior_spend)::DOUBLE / prior_spend::DOUBLE END AS change_pct
FROM sums
