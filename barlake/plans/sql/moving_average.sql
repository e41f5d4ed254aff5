SELECT ticker, trade_date, sma_7 FROM gold
