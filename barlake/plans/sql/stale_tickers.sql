SELECT ticker, max(trade_date) AS last_trade_date,
  ((SELECT max(trade_date) FROM gold) - max(trade_date))::INTEGER AS days_behind
FROM gold GROUP BY ticker HAVING max(trade_date) < (SELECT max(trade_date) FROM gold)
