, audit AS (
  SELECT ticker, try_strptime(trade_date, '%Y-%m-%d')::DATE AS trade_date,
    CASE upper(trim(signal))
      WHEN 'BUY' THEN 'BUY' WHEN 'SELL' THEN 'SELL' WHEN 'NEUTRAL' THEN 'NEUTRAL'
      WHEN 'COMPRA' THEN 'BUY' WHEN 'VENDA' THEN 'SELL' WHEN 'NEUTRO' THEN 'NEUTRAL' END AS signal,
    execution_price,
    timezone('UTC', try_strptime(decided_at, '%Y-%m-%d %H:%M:%S')) AS decided_at
  FROM decision_log
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
      ORDER BY decided_at DESC NULLS LAST, execution_price DESC NULLS LAST, signal DESC NULLS LAST) AS rk
  FROM audit WHERE trade_date IS NOT NULL
),
d AS (SELECT ticker, trade_date, signal FROM kept WHERE rk = 1),
o AS (
  SELECT d.ticker, d.trade_date, d.signal, s."close" AS session_close,
    (SELECT min(b.trade_date) FROM bars b WHERE b.ticker = d.ticker AND b.trade_date > d.trade_date) AS next_date
  FROM d LEFT JOIN bars s ON s.ticker = d.ticker AND s.trade_date = d.trade_date
)
SELECT o.ticker, o.trade_date, o.signal, o.session_close, o.next_date, n."close" AS next_close,
  (n."close" / NULLIF(o.session_close, 0) - 1) * 100 AS next_return_pct
FROM o LEFT JOIN bars n ON n.ticker = o.ticker AND n.trade_date = o.next_date
