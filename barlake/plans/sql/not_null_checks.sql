, silver AS (SELECT DISTINCT ticker, trade_date, "open", high, low, "close", volume FROM valid)
SELECT 'silver_bars' AS table_name, 'trade_date' AS column_name, count(*) FILTER (WHERE trade_date IS NULL) AS failures, count(*) FILTER (WHERE trade_date IS NULL) = 0 AS passed FROM silver
UNION ALL SELECT 'silver_bars', 'ticker', count(*) FILTER (WHERE ticker IS NULL), count(*) FILTER (WHERE ticker IS NULL) = 0 FROM silver
UNION ALL SELECT 'silver_bars', 'close', count(*) FILTER (WHERE "close" IS NULL), count(*) FILTER (WHERE "close" IS NULL) = 0 FROM silver
UNION ALL SELECT 'gold_performance', 'trade_date', count(*) FILTER (WHERE trade_date IS NULL), count(*) FILTER (WHERE trade_date IS NULL) = 0 FROM gold
UNION ALL SELECT 'gold_performance', 'ticker', count(*) FILTER (WHERE ticker IS NULL), count(*) FILTER (WHERE ticker IS NULL) = 0 FROM gold
