SELECT source_file, line_no, landed_at, "date", "close", high, low, "open", volume FROM price_lines
UNION ALL
SELECT 'stock_prices/' || u.ticker || '/' || u.ticker || '_20250102_1830.csv' AS source_file,
  CAST(row_number() OVER (PARTITION BY u.ticker ORDER BY p.bar_date) AS INTEGER) AS line_no,
  TIMESTAMPTZ '2025-01-02 18:31:00+00' AS landed_at,
  strftime(p.bar_date, '%Y-%m-%d') AS "date",
  CASE WHEN lower(CAST(p."close" AS VARCHAR)) NOT LIKE '%nan%' THEN CAST(p."close" AS VARCHAR) END AS "close",
  CASE WHEN lower(CAST(p.high AS VARCHAR)) NOT LIKE '%nan%' THEN CAST(p.high AS VARCHAR) END AS high,
  CASE WHEN lower(CAST(p.low AS VARCHAR)) NOT LIKE '%nan%' THEN CAST(p.low AS VARCHAR) END AS low,
  CASE WHEN lower(CAST(p."open" AS VARCHAR)) NOT LIKE '%nan%' THEN CAST(p."open" AS VARCHAR) END AS "open",
  CAST(p.volume AS VARCHAR) AS volume
FROM provider_bars p JOIN (
  SELECT DISTINCT ticker FROM (
    SELECT regexp_extract(source_file, 'stock_prices/([^/]*)/', 1) AS ticker FROM price_lines
    UNION ALL
    SELECT replace(upper(regexp_replace(raw_symbol, '^[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+$', '', 'g')), '.SA', '')
    FROM ticker_requests WHERE route = 'POST /ingest' AND raw_symbol IS NOT NULL
    /* extra symbol */
  ) WHERE ticker <> ''
) u ON p.symbol = u.ticker || '.SA'
WHERE p.bar_date > DATE '2025-01-02' - INTERVAL 2 YEAR AND p.bar_date <= DATE '2025-01-02'
