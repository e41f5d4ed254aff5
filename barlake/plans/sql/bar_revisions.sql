, versions AS (
  SELECT ticker, trade_date, count(*) AS versions
  FROM (SELECT DISTINCT ticker, trade_date, "open", high, low, "close", volume FROM valid)
  GROUP BY ticker, trade_date HAVING count(*) > 1
),
last_ranked AS (
  SELECT ticker, trade_date, "close", row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY snapshot_at ASC NULLS FIRST, source_file ASC NULLS FIRST, "close" ASC NULLS FIRST,
             "open" ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST, volume ASC NULLS FIRST
  ) AS rk FROM valid
)
SELECT v.ticker, v.trade_date, v.versions, f."close" AS first_close, l."close" AS last_close,
  (l."close" / NULLIF(f."close", 0) - 1) * 100 AS change_pct
FROM versions v
JOIN (SELECT * FROM ranked WHERE rk = 1) l USING (ticker, trade_date)
JOIN (SELECT * FROM last_ranked WHERE rk = 1) f USING (ticker, trade_date)
