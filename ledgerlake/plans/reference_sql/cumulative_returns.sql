-- Running product of (1 + return) per symbol.
WITH prices AS (
  SELECT symbol, trade_date, max(close) AS close FROM quotes
  WHERE trade_date >= DATE '2002-01-01' AND trade_date < DATE '2026-01-01' AND close IS NOT NULL
  GROUP BY ALL
), mc AS (
  SELECT symbol, date_trunc('month', trade_date)::DATE AS month, arg_max(close, trade_date) AS month_close
  FROM prices GROUP BY ALL
), span AS (
  SELECT symbol, min(month) AS first_month FROM mc GROUP BY ALL
), months AS (
  SELECT s.symbol, g.month::DATE AS month
  FROM span s, LATERAL generate_series(s.first_month, (SELECT date_trunc('month', max(trade_date))::DATE FROM prices), INTERVAL 1 MONTH) AS g(month)
), me AS (
  SELECT m.symbol, last_day(m.month) AS month_end,
         last_value(c.month_close IGNORE NULLS) OVER (PARTITION BY m.symbol ORDER BY m.month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
         c.month_close IS NULL AS carried
  FROM months m LEFT JOIN mc c USING (symbol, month)
), mr AS (
  SELECT symbol, month_end,
         close / lag(close) OVER (PARTITION BY symbol ORDER BY month_end) - 1 AS monthly_return
  FROM me
)
SELECT symbol, month_end,
       CASE WHEN monthly_return IS NULL THEN NULL ELSE
         exp(sum(ln(1 + monthly_return)) OVER (PARTITION BY symbol ORDER BY month_end
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS growth
FROM mr
