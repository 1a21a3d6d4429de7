-- Sum of each symbol's last six payments and half of it.
WITH ranked AS (
  SELECT symbol, amount FROM payouts
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY pay_date DESC, amount DESC) <= 6
)
SELECT symbol, CAST(count(*) AS INT) AS payments, CAST(sum(amount) AS DECIMAL(18,6)) AS last6_total,
       CAST(sum(amount) / 2 AS DECIMAL(18,7)) AS half_total
FROM ranked GROUP BY ALL
