SELECT ticker, min("close") * 0.98 AS price_lower, max("close") * 1.02 AS price_upper
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rk FROM gold)
WHERE rk <= 60 GROUP BY ticker
