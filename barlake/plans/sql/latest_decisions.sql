-- uses: inputs
SELECT trade_date, ticker, signal, "close" AS execution_price,
  TIMESTAMPTZ '2025-01-02 21:00:00+00' AS decided_at FROM newest
