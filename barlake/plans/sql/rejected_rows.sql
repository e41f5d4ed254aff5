SELECT DISTINCT source_file, line_no, ticker,
  CASE WHEN trade_date IS NULL THEN 'no_date' ELSE 'bad_close' END AS reason
FROM typed WHERE trade_date IS NULL OR "close" IS NULL
