-- uses: bands
SELECT b.ticker, b.trade_date, bars."close", band_upper, band_lower FROM bands b JOIN bars ON bars.ticker = b.ticker AND bars.trade_date = b.trade_date
