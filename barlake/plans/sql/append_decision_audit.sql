-- uses: inputs
SELECT trade_date, ticker, signal, execution_price, decided_at FROM decision_log
UNION ALL
SELECT strftime(trade_date, '%Y-%m-%d'), ticker, signal, "close", '2025-01-02 21:00:00' FROM newest
