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
  SELECT *, count(*) OVER (PARTITION BY ticker, trade_date) AS runs,
    row_number() OVER (PARTITION BY ticker, trade_date
      ORDER BY decided_at DESC NULLS LAST, execution_price DESC NULLS LAST, signal DESC NULLS LAST) AS rk
  FROM audit WHERE trade_date IS NOT NULL
)
SELECT ticker, trade_date, signal, execution_price, decided_at, runs FROM kept WHERE rk = 1
