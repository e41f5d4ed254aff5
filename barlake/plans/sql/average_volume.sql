SELECT ticker, trade_date,
  avg(volume) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS avg_volume_21
FROM bars
