, forms AS (
  SELECT request_id, raw_symbol,
    upper(regexp_replace(raw_symbol, '^[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+$', '', 'g')) AS u
  FROM ticker_requests WHERE raw_symbol IS NOT NULL
)
SELECT request_id, raw_symbol, replace(u, '.SA', '') AS ticker,
  CASE WHEN contains(u, '.SA') THEN u ELSE u || '.SA' END AS provider_symbol
FROM forms
