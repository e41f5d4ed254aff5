, reads AS (
  SELECT request_id, route, CASE WHEN route = 'GET /history' THEN
    replace(upper(regexp_replace(raw_symbol, '^[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+$', '', 'g')), '.SA', '')
  END AS ticker
  FROM ticker_requests WHERE route IN ('GET /history', 'GET /market-status')
),
answers AS (
  SELECT r.request_id, r.route, r.ticker, g.trade_date, g."close"
  FROM reads r JOIN gold g ON CASE WHEN r.route = 'GET /history' THEN g.ticker = r.ticker AND r.ticker <> ''
    ELSE g.trade_date = (SELECT max(trade_date) FROM gold) END
)
SELECT r.request_id, r.route, r.ticker, count(a.trade_date) AS rows, min(a.trade_date) AS first_date, max(a.trade_date) AS last_date,
  CASE WHEN r.route = 'GET /history' THEN arg_max(a."close", a.trade_date) END AS last_close
FROM reads r LEFT JOIN answers a ON a.request_id = r.request_id
GROUP BY r.request_id, r.route, r.ticker
