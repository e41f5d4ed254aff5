, arrivals AS (
  SELECT ticker, trade_date, "close", volume, source_file, landed_at, line_no,
    max(trade_date) OVER (PARTITION BY ticker ORDER BY landed_at, source_file, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM valid
),
series AS (
  SELECT ticker, trade_date, "close", volume, source_file,
    row_number() OVER w AS i,
    (("close" / NULLIF(lag("close") OVER w, 0)) - 1) * 100 AS return_pct,
    avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS avg_volume_21
  FROM arrivals WHERE seen IS NULL OR trade_date > seen
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
s_ema AS (
  SELECT ticker, i, "close" AS ema_21 FROM series WHERE i = 1
  UNION ALL
  SELECT n.ticker, n.i, e.ema_21 + (2.0 / 22.0) * (n."close" - e.ema_21)
  FROM s_ema e JOIN series n ON n.ticker = e.ticker AND n.i = e.i + 1
)
SELECT s.ticker, s.trade_date, s."close",
  CASE
    WHEN s.return_pct IS NULL OR s.volume IS NULL OR s.avg_volume_21 IS NULL THEN 'NEUTRAL'
    WHEN s.return_pct < 0 AND s.volume < s.avg_volume_21 AND s."close" > e.ema_21 THEN 'BUY'
    WHEN s.return_pct > 0 AND s.volume > s.avg_volume_21 AND s."close" < e.ema_21 THEN 'SELL'
    ELSE 'NEUTRAL' END AS signal,
  s.source_file
FROM series s JOIN s_ema e ON e.ticker = s.ticker AND e.i = s.i
