-- Monthly returns that today's holdings would have had, in months where every symbol has one.
WITH h AS MATERIALIZED (SELECT * FROM {{portfolio_holdings_job}}
), m AS MATERIALIZED (SELECT * FROM {{monthly_returns}}
), priced AS (
  SELECT owner_id, symbol, sum(market_value) AS value FROM h WHERE symbol <> 'CASH' AND symbol IN (SELECT symbol FROM m) GROUP BY ALL
), total AS (
  SELECT owner_id, sum(value) AS priced_value, count(*) AS symbols FROM priced GROUP BY ALL
), by_month AS (
  SELECT owner_id, month_end, sum(value::DOUBLE / priced_value::DOUBLE * monthly_return) AS r
  FROM priced JOIN total USING (owner_id) JOIN m USING (symbol)
  GROUP BY owner_id, month_end, symbols HAVING count(monthly_return) = symbols
), moments AS (
  SELECT owner_id, count(*) AS months, avg(r) AS mean_return, stddev_samp(r) AS volatility FROM by_month GROUP BY ALL
)
SELECT owner_id, coalesce(priced_value, 0) AS priced_value, coalesce(symbols, 0) AS symbols, coalesce(months, 0) AS months,
       CASE WHEN priced_value > 0 THEN mean_return END AS mean_return, CASE WHEN priced_value > 0 THEN volatility END AS volatility
FROM (SELECT DISTINCT owner_id FROM h) LEFT JOIN total USING (owner_id) LEFT JOIN moments USING (owner_id)
