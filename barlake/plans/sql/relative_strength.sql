, numbered AS (
  SELECT ticker, trade_date, "close",
    row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS i,
    greatest("close" - lag("close") OVER (PARTITION BY ticker ORDER BY trade_date), 0) AS gain,
    greatest(lag("close") OVER (PARTITION BY ticker ORDER BY trade_date) - "close", 0) AS loss
  FROM bars
),
seed AS (
  SELECT ticker, 15 AS i, sum(gain) / 14 AS g, sum(loss) / 14 AS l
  FROM numbered WHERE i BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
),
wilder AS (
  SELECT ticker, i, g, l FROM seed
  UNION ALL
  SELECT n.ticker, n.i, (w.g * 13 + n.gain) / 14, (w.l * 13 + n.loss) / 14
  FROM wilder w JOIN numbered n ON n.ticker = w.ticker AND n.i = w.i + 1
)
SELECT n.ticker, n.trade_date,
  CASE WHEN w.i IS NULL THEN NULL WHEN w.g + w.l = 0 THEN 50.0 ELSE 100.0 * w.g / (w.g + w.l) END AS rsi_14
FROM numbered n LEFT JOIN wilder w ON w.ticker = n.ticker AND w.i = n.i
