SELECT ticker, trade_date, count(*) AS versions, min("close") AS min_close, max("close") AS max_close
FROM (SELECT DISTINCT ticker, trade_date, "open", high, low, "close", volume FROM valid)
GROUP BY ticker, trade_date HAVING count(*) > 1
