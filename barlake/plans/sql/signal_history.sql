-- uses: inputs
SELECT ticker, trade_date, "close", return_pct, volume, avg_volume_21, ema_21, signal,
  CASE signal WHEN 'BUY' THEN 'low-volume fall above EMA' WHEN 'SELL' THEN 'high-volume rise below EMA'
    ELSE 'inconclusive' END AS reason
FROM labelled
