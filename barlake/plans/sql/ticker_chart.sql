-- uses: inputs
SELECT ticker, trade_date, "close", band_upper, band_lower,
  CAST(row_number() OVER (ORDER BY trade_date) AS INTEGER) AS seq
FROM (SELECT * FROM inputs WHERE ticker = 'QBRX11' ORDER BY trade_date DESC LIMIT 60)
