-- uses: inputs
, sell_marked AS (
  SELECT ticker, trade_date, "close", signal,
    count(*) FILTER (WHERE signal = 'SELL') OVER (PARTITION BY ticker ORDER BY trade_date) AS sells_before
  FROM labelled
),
entries AS (
  -- The first BUY since a SELL opens a position; the SELL that follows it closes it.
  SELECT ticker, sells_before, min(trade_date) AS entry_date, arg_min("close", trade_date) AS entry_price
  FROM sell_marked WHERE signal = 'BUY' GROUP BY ticker, sells_before
),
exits AS (
  SELECT ticker, sells_before - 1 AS sells_before, trade_date AS exit_date, "close" AS exit_price
  FROM sell_marked WHERE signal = 'SELL'
)
SELECT e.ticker, entry_date, entry_price, exit_date, exit_price, (exit_price / NULLIF(entry_price, 0) - 1) * 100 AS return_pct
FROM entries e LEFT JOIN exits x ON x.ticker = e.ticker AND x.sells_before = e.sells_before
