SELECT ticker, trade_date, "open", high, low, "close", volume, return_pct, sma_7
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rk FROM gold)
WHERE rk <= 60
