, closes AS (
  SELECT DISTINCT symbol, bar_date AS trade_date, "close" AS provider_close FROM provider_bars
  WHERE "close" IS NOT NULL AND lower(CAST("close" AS VARCHAR)) NOT LIKE '%nan%'
),
per_session AS (
  SELECT b.ticker, b.trade_date,
    max(CASE WHEN abs(c.provider_close - b."close") > abs(b."close") * 1e-9 THEN 1 ELSE 0 END) AS revised,
    max(abs(c.provider_close / NULLIF(b."close", 0) - 1) * 100) AS change_pct
  FROM bars b JOIN closes c ON c.symbol = b.ticker || '.SA' AND c.trade_date = b.trade_date
  GROUP BY b.ticker, b.trade_date
)
SELECT ticker, count(*) AS sessions, sum(revised)::BIGINT AS revised_sessions, max(change_pct) AS max_change_pct
FROM per_session GROUP BY ticker
