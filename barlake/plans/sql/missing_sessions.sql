, spans AS (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM bars GROUP BY ticker),
sessions AS (SELECT DISTINCT trade_date FROM bars)
SELECT s.ticker, d.trade_date,
  (SELECT min(b.trade_date) FROM bars b WHERE b.ticker = s.ticker AND b.trade_date > d.trade_date) AS next_date
FROM spans s JOIN sessions d ON d.trade_date > s.first_date AND d.trade_date < s.last_date
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.trade_date = d.trade_date)
