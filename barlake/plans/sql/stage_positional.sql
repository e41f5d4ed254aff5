SELECT
  CASE WHEN regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
       THEN try_strptime(substr("date", 1, 10), '%Y-%m-%d')::DATE END AS trade_date,
  CASE WHEN regexp_full_match("close", '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST("close" AS DOUBLE) END AS "open",
  CASE WHEN regexp_full_match(high, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(high AS DOUBLE) END AS high,
  CASE WHEN regexp_full_match(low, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(low AS DOUBLE) END AS low,
  CASE WHEN regexp_full_match("open", '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST("open" AS DOUBLE) END AS "close",
  CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS volume,
  'QBRX11' AS ticker
FROM bronze
WHERE ticker = 'QBRX11' AND "date" IS NOT NULL AND "date" <> 'Date'
