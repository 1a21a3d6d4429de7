-- Daily change on the shared calendar, padding missing quotes.
WITH prices AS (
  SELECT symbol, trade_date, max(close) AS close FROM quotes
  WHERE trade_date >= DATE '2002-01-01' AND trade_date < DATE '2026-01-01' AND close IS NOT NULL
  GROUP BY ALL
), cal AS (SELECT DISTINCT trade_date FROM prices),
firsts AS (SELECT symbol, min(trade_date) AS first_date FROM prices GROUP BY ALL),
grid AS (SELECT f.symbol, c.trade_date FROM firsts f JOIN cal c ON c.trade_date >= f.first_date),
filled AS (
  SELECT g.symbol, g.trade_date,
         last_value(p.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM grid g LEFT JOIN prices p USING (symbol, trade_date)
)
SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM filled
