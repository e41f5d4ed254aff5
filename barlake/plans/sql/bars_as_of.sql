, known AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY snapshot_at DESC NULLS LAST, source_file DESC NULLS LAST, "close" DESC NULLS LAST,
             "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST
  ) AS rk2
  FROM valid WHERE snapshot_at IS NOT NULL AND snapshot_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT ticker, trade_date, "open", high, low, "close", volume, snapshot_at, source_file
FROM known WHERE rk2 = 1
