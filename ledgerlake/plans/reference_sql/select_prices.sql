-- Usable daily closes, one per symbol and day.
WITH prices AS (
  SELECT symbol, trade_date, max(close) AS close FROM quotes
  WHERE trade_date >= DATE '2002-01-01' AND trade_date < DATE '2026-01-01' AND close IS NOT NULL
  GROUP BY ALL
)
SELECT symbol, trade_date, close FROM prices
