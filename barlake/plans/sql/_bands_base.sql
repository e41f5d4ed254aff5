-- Shared continuation: 20-bar Bollinger bands (mean +/- 2 population deviations) over `bars`.
, lagged AS (
  SELECT ticker, trade_date, "close",
    lag("close", 1) OVER w AS c1,
    lag("close", 2) OVER w AS c2,
    lag("close", 3) OVER w AS c3,
    lag("close", 4) OVER w AS c4,
    lag("close", 5) OVER w AS c5,
    lag("close", 6) OVER w AS c6,
    lag("close", 7) OVER w AS c7,
    lag("close", 8) OVER w AS c8,
    lag("close", 9) OVER w AS c9,
    lag("close", 10) OVER w AS c10,
    lag("close", 11) OVER w AS c11,
    lag("close", 12) OVER w AS c12,
    lag("close", 13) OVER w AS c13,
    lag("close", 14) OVER w AS c14,
    lag("close", 15) OVER w AS c15,
    lag("close", 16) OVER w AS c16,
    lag("close", 17) OVER w AS c17,
    lag("close", 18) OVER w AS c18,
    lag("close", 19) OVER w AS c19
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
band_mean AS (
  SELECT *, ((((((((((((((((((("close" + c1) + c2) + c3) + c4) + c5) + c6) + c7) + c8) + c9) + c10) + c11) + c12) + c13) + c14) + c15) + c16) + c17) + c18) + c19) / 20.0 AS bm FROM lagged
),
bands AS (
  SELECT ticker, trade_date,
    CASE WHEN c19 IS NULL THEN NULL
      WHEN least("close", c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19) = greatest("close", c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19) THEN "close"
      ELSE bm + 2.0 * sqrt(((((((((((((((((((((("close" - bm) * ("close" - bm)) + ((c1 - bm) * (c1 - bm))) + ((c2 - bm) * (c2 - bm))) + ((c3 - bm) * (c3 - bm))) + ((c4 - bm) * (c4 - bm))) + ((c5 - bm) * (c5 - bm))) + ((c6 - bm) * (c6 - bm))) + ((c7 - bm) * (c7 - bm))) + ((c8 - bm) * (c8 - bm))) + ((c9 - bm) * (c9 - bm))) + ((c10 - bm) * (c10 - bm))) + ((c11 - bm) * (c11 - bm))) + ((c12 - bm) * (c12 - bm))) + ((c13 - bm) * (c13 - bm))) + ((c14 - bm) * (c14 - bm))) + ((c15 - bm) * (c15 - bm))) + ((c16 - bm) * (c16 - bm))) + ((c17 - bm) * (c17 - bm))) + ((c18 - bm) * (c18 - bm))) + ((c19 - bm) * (c19 - bm))) / 20.0) END AS band_upper,
    CASE WHEN c19 IS NULL THEN NULL
      WHEN least("close", c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19) = greatest("close", c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19) THEN "close"
      ELSE bm - 2.0 * sqrt(((((((((((((((((((((("close" - bm) * ("close" - bm)) + ((c1 - bm) * (c1 - bm))) + ((c2 - bm) * (c2 - bm))) + ((c3 - bm) * (c3 - bm))) + ((c4 - bm) * (c4 - bm))) + ((c5 - bm) * (c5 - bm))) + ((c6 - bm) * (c6 - bm))) + ((c7 - bm) * (c7 - bm))) + ((c8 - bm) * (c8 - bm))) + ((c9 - bm) * (c9 - bm))) + ((c10 - bm) * (c10 - bm))) + ((c11 - bm) * (c11 - bm))) + ((c12 - bm) * (c12 - bm))) + ((c13 - bm) * (c13 - bm))) + ((c14 - bm) * (c14 - bm))) + ((c15 - bm) * (c15 - bm))) + ((c16 - bm) * (c16 - bm))) + ((c17 - bm) * (c17 - bm))) + ((c18 - bm) * (c18 - bm))) + ((c19 - bm) * (c19 - bm))) / 20.0) END AS band_lower
  FROM band_mean
)
