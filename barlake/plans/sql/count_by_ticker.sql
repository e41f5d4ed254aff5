SELECT ticker, count(*) AS "rows" FROM bronze GROUP BY ticker
