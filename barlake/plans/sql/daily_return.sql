SELECT ticker, trade_date, return_pct FROM gold
