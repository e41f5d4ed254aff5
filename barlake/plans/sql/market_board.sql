-- uses: inputs
SELECT ticker, trade_date, "close",
  'R$ ' || CAST(round(CAST(CAST("close" AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2))::VARCHAR AS price_text,
  signal
FROM labelled WHERE trade_date = (SELECT max(trade_date) FROM labelled)
