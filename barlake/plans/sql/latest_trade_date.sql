SELECT max(trade_date) AS latest_date FROM gold
