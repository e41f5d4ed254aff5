, universe AS (
  SELECT DISTINCT ticker FROM (
    SELECT ticker FROM bronze WHERE ticker <> ''
    UNION ALL
    SELECT replace(upper(regexp_replace(raw_symbol, '^[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+$', '', 'g')), '.SA', '') AS ticker
    FROM ticker_requests WHERE route = 'POST /ingest' AND raw_symbol IS NOT NULL
  ) WHERE ticker <> ''
)
SELECT u.ticker, p.bar_date AS trade_date, p."open", p.high, p.low, p."close", p.volume
FROM provider_bars p JOIN universe u ON p.symbol = u.ticker || '.SA'
WHERE p.bar_date > DATE '2024-12-31' - INTERVAL 2 YEAR AND p.bar_date <= DATE '2024-12-31'
