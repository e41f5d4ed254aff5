SELECT * FROM gold WHERE trade_date = (SELECT max(trade_date) FROM gold)
