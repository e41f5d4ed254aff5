SELECT ticker, trade_date, "open", high, low, "close", volume FROM bars
WHERE trade_date = (SELECT max(trade_date) FROM bars)
