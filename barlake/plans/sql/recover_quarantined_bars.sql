, repairable AS (
  SELECT b.ticker, b.source_file, b.snapshot_at, try_strptime(b."date", '%d/%m/%Y')::DATE AS trade_date,
    t."open", t.high, t.low, t."close", t.volume
  FROM bronze b JOIN typed t ON t.source_file = b.source_file AND t.line_no = b.line_no
  WHERE regexp_full_match(b."date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND t."close" IS NOT NULL
),
candidates AS (
  SELECT ticker, trade_date, "open", high, low, "close", volume, snapshot_at, source_file FROM valid
  UNION ALL
  SELECT ticker, trade_date, "open", high, low, "close", volume, snapshot_at, source_file FROM repairable WHERE trade_date IS NOT NULL
)
SELECT ticker, trade_date, "open", high, low, "close", volume, snapshot_at, source_file FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY snapshot_at DESC NULLS LAST, source_file DESC NULLS LAST, "close" DESC NULLS LAST,
             "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST
  ) AS place FROM candidates
) WHERE place = 1
