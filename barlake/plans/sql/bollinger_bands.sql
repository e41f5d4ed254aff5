-- uses: bands
SELECT ticker, trade_date, band_upper, band_lower FROM bands
