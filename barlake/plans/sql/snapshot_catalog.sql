, lines AS (
  SELECT source_file, line_no, any_value(ticker) AS ticker, any_value(snapshot_at) AS snapshot_at,
    min(landed_at) AS landed_at, count(*) AS copies,
    bool_or(trade_date IS NOT NULL AND "close" IS NOT NULL) AS valid,
    any_value(trade_date) AS trade_date
  FROM typed GROUP BY source_file, line_no
)
SELECT source_file, any_value(ticker) AS ticker, any_value(snapshot_at) AS snapshot_at,
  min(landed_at) AS landed_at, count(*) AS records, count(*) FILTER (WHERE valid) AS valid_records,
  sum(CASE WHEN line_no = 1 THEN copies ELSE 0 END)::BIGINT AS deliveries,
  min(trade_date) FILTER (WHERE valid) AS first_date, max(trade_date) FILTER (WHERE valid) AS last_date,
  floor(epoch_us(min(landed_at)) / 1e6 - epoch_us(any_value(snapshot_at)) / 1e6)::BIGINT AS land_delay_s
FROM lines GROUP BY source_file
