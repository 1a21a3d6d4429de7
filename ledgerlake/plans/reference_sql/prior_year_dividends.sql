-- Dividends per share paid in 2025 for every symbol with a usable close.
WITH prices AS (
  SELECT symbol, trade_date, max(close) AS close FROM quotes
  WHERE trade_date >= DATE '2002-01-01' AND trade_date < DATE '2026-01-01' AND close IS NOT NULL
  GROUP BY ALL
), paid AS (
  SELECT symbol, sum(amount) AS paid FROM payouts
  WHERE pay_date >= DATE '2025-01-01' AND pay_date < DATE '2026-01-01' GROUP BY ALL
)
SELECT s.symbol, 2025 AS year, CAST(coalesce(p.paid, 0) AS DECIMAL(18,6)) AS dividends
FROM (SELECT DISTINCT symbol FROM prices) s LEFT JOIN paid p USING (symbol)
