, universe AS (
  SELECT DISTINCT ticker FROM (
    SELECT ticker FROM bronze WHERE ticker <> ''
    UNION ALL
    SELECT replace(upper(regexp_replace(raw_symbol, '^[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+$', '', 'g')), '.SA', '') AS ticker
    FROM ticker_requests WHERE route = 'POST /ingest' AND raw_symbol IS NOT NULL
  ) WHERE ticker <> ''
)
SELECT 'stock_prices/' || u.ticker || '/' || u.ticker || '_20250102_1830.csv' AS source_file,
  p.bar_date AS trade_date,
  CASE WHEN lower(CAST(p."close" AS VARCHAR)) NOT LIKE '%nan%' THEN p."close" END AS "close",
  CASE WHEN lower(CAST(p.high AS VARCHAR)) NOT LIKE '%nan%' THEN p.high END AS high,
  CASE WHEN lower(CAST(p.low AS VARCHAR)) NOT LIKE '%nan%' THEN p.low END AS low,
  CASE WHEN lower(CAST(p."open" AS VARCHAR)) NOT LIKE '%nan%' THEN p."open" END AS "open",
  p.volume
FROM provider_bars p JOIN universe u ON p.symbol = u.ticker || '.SA'
WHERE p.bar_date > DATE '2025-01-02' - INTERVAL 2 YEAR AND p.bar_date <= DATE '2025-01-02'
