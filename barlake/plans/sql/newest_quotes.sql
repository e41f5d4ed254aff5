SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) = 1
