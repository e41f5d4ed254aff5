SELECT *, CAST(row_number() OVER (ORDER BY trade_date) AS INTEGER) AS seq FROM gold WHERE ticker = 'QBRX11'
