-- uses: inputs
SELECT ticker, count(*) FILTER (WHERE signal = 'BUY') AS buys, count(*) FILTER (WHERE signal = 'SELL') AS sells,
  count(*) FILTER (WHERE signal = 'NEUTRAL') AS neutrals, count(*) AS bars
FROM labelled GROUP BY ticker
