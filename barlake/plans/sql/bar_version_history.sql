, downloads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, trade_date, snapshot_at
      ORDER BY source_file DESC NULLS LAST, "close" DESC NULLS LAST, "open" DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST
    ) AS place
    FROM valid WHERE snapshot_at IS NOT NULL
  ) WHERE place = 1
),
begun AS (
  SELECT *, row("open", high, low, "close", volume) IS DISTINCT FROM lag(row("open", high, low, "close", volume)) OVER w
    OR lag(snapshot_at) OVER w IS NULL AS begins
  FROM downloads WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY snapshot_at)
)
SELECT ticker, trade_date, "open", high, low, "close", volume, snapshot_at AS known_from,
  lead(snapshot_at) OVER (PARTITION BY ticker, trade_date ORDER BY snapshot_at) AS known_to
FROM begun WHERE begins
