-- uses: inputs
SELECT ticker, trade_date, "open", high, low, "close", volume, return_pct, sma_7,
  avg_volume_21, ema_21, band_upper, band_lower, rsi_14 FROM inputs
