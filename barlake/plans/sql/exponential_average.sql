, numbered AS (
  SELECT ticker, trade_date, "close", row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS i FROM bars
),
ema AS (
  SELECT ticker, trade_date, i, "close" AS ema_21 FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.ticker, n.trade_date, n.i, e.ema_21 + (2.0 / 22.0) * (n."close" - e.ema_21)
  FROM ema e JOIN numbered n ON n.ticker = e.ticker AND n.i = e.i + 1
)
SELECT ticker, trade_date, ema_21 FROM ema
