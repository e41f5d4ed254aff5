SELECT 'bronze' AS table_name, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM bronze
UNION ALL SELECT 'silver', count(*), count(DISTINCT ticker) FROM bars
UNION ALL SELECT 'quarantine', count(*), count(DISTINCT ticker) FROM (SELECT DISTINCT source_file, line_no, ticker FROM typed WHERE trade_date IS NULL OR "close" IS NULL)
UNION ALL SELECT 'gold', count(*), count(DISTINCT ticker) FROM gold
UNION ALL SELECT 'decision_audit', count(*), count(DISTINCT ticker) FROM decision_log
