-- Shared continuation: decision inputs (mean volume, EMA, bands, RSI) and signals over `bars`.
, inp_numbered AS (
  SELECT ticker, trade_date, "close",
    row_number() OVER w AS i,
    greatest("close" - lag("close") OVER w, 0) AS gain,
    greatest(lag("close") OVER w - "close", 0) AS loss
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
inp_ema AS (
  SELECT ticker, i, "close" AS ema_21 FROM inp_numbered WHERE i = 1
  UNION ALL
  SELECT n.ticker, n.i, e.ema_21 + (2.0 / 22.0) * (n."close" - e.ema_21)
  FROM inp_ema e JOIN inp_numbered n ON n.ticker = e.ticker AND n.i = e.i + 1
),
inp_seed AS (
  SELECT ticker, 15 AS i, sum(gain) / 14 AS g, sum(loss) / 14 AS l
  FROM inp_numbered WHERE i BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
),
inp_wilder AS (
  SELECT ticker, i, g, l FROM inp_seed
  UNION ALL
  SELECT n.ticker, n.i, (w.g * 13 + n.gain) / 14, (w.l * 13 + n.loss) / 14
  FROM inp_wilder w JOIN inp_numbered n ON n.ticker = w.ticker AND n.i = w.i + 1
),
inp_windows AS (
  SELECT ticker, trade_date,
    avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS avg_volume_21
  FROM bars
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
inputs AS (
  SELECT g.ticker, g.trade_date, g."open", g.high, g.low, g."close", g.volume, g.return_pct, g.sma_7,
    w.avg_volume_21, e.ema_21,
    bd.band_upper, bd.band_lower,
    CASE WHEN r.i IS NULL THEN NULL WHEN r.g + r.l = 0 THEN 50.0 ELSE 100.0 * r.g / (r.g + r.l) END AS rsi_14
  FROM gold g
  JOIN inp_windows w ON w.ticker = g.ticker AND w.trade_date = g.trade_date
  JOIN bands bd ON bd.ticker = g.ticker AND bd.trade_date = g.trade_date
  JOIN inp_numbered n ON n.ticker = g.ticker AND n.trade_date = g.trade_date
  JOIN inp_ema e ON e.ticker = n.ticker AND e.i = n.i
  LEFT JOIN inp_wilder r ON r.ticker = n.ticker AND r.i = n.i
),
labelled AS (
  SELECT *, CASE
    WHEN return_pct IS NULL OR volume IS NULL OR avg_volume_21 IS NULL OR "close" IS NULL OR ema_21 IS NULL
      OR isnan(return_pct) OR isnan(volume) OR isnan(avg_volume_21) OR isnan("close") OR isnan(ema_21) THEN 'NEUTRAL'
    WHEN return_pct < 0 AND volume < avg_volume_21 AND "close" > ema_21 THEN 'BUY'
    WHEN return_pct > 0 AND volume > avg_volume_21 AND "close" < ema_21 THEN 'SELL'
    ELSE 'NEUTRAL' END AS signal
  FROM inputs
),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS newest_rk FROM labelled)
  WHERE newest_rk = 1
)
