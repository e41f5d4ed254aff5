-- Shared prefix: landed records -> bronze -> typed records -> valid records -> bars.
WITH RECURSIVE bronze AS (
  SELECT
    regexp_extract(source_file, 'stock_prices/([^/]*)/', 1) AS ticker,
    source_file,
    line_no,
    CASE WHEN regexp_extract(source_file, '_([0-9]{8}_[0-9]{4})[.]csv$', 1) <> ''
         THEN timezone('UTC', try_strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{4})[.]csv$', 1), '%Y%m%d_%H%M'))
    END AS snapshot_at,
    "date", "close", high, low, "open", volume, landed_at
  FROM price_lines
),
typed AS (
  SELECT
    ticker, source_file, line_no, snapshot_at, landed_at,
    CASE WHEN regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
         THEN try_strptime(substr("date", 1, 10), '%Y-%m-%d')::DATE END AS trade_date,
    CASE WHEN regexp_full_match("open", '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST("open" AS DOUBLE) END AS "open",
    CASE WHEN regexp_full_match(high, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(high AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(low AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match("close", '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST("close" AS DOUBLE) END AS "close",
    CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DOUBLE) END AS volume
  FROM bronze
),
valid AS (
  SELECT * FROM typed WHERE trade_date IS NOT NULL AND "close" IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY snapshot_at DESC NULLS LAST, source_file DESC NULLS LAST, "close" DESC NULLS LAST,
             "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST
  ) AS rk
  FROM valid
),
lineage_bars AS (
  SELECT ticker, trade_date, "open", high, low, "close", volume, snapshot_at, source_file
  FROM ranked WHERE rk = 1
),
bars AS (
  SELECT ticker, trade_date, "open", high, low, "close", volume FROM lineage_bars
),
gold AS (
  SELECT ticker, trade_date, "open", high, low, "close", volume,
    (("close" / NULLIF(lag("close") OVER w, 0)) - 1) * 100 AS return_pct,
    avg("close") OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7
  FROM bars
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
