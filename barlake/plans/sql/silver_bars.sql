SELECT DISTINCT ticker, trade_date, "open", high, low, "close", volume FROM valid
