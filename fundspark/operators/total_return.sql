-- Total return from NAVs and factors over the year before the latest statement day.
WITH h AS ({history}),
bb AS (SELECT max(as_of) AS hi, CAST(max(as_of) - INTERVAL 12 MONTH AS DATE) AS lo
       FROM ({clean}) c),
g AS (
  SELECT fund_id, series,
         max(CASE WHEN as_of = lo THEN nav END) AS nav_from,
         max(CASE WHEN as_of = hi THEN nav END) AS nav_to,
         count(CASE WHEN as_of = lo THEN 1 END) AS n_from,
         count(CASE WHEN as_of = hi THEN 1 END) AS n_to,
         coalesce(product(CASE WHEN as_of > lo THEN adj_factor * dist_factor END), 1.0) AS growth
  FROM h, bb WHERE as_of >= lo AND as_of <= hi
  GROUP BY fund_id, series)
SELECT fund_id, series,
       CASE WHEN nav_from = 0 THEN nav_to * growth * CAST('inf' AS DOUBLE)
            ELSE nav_to * growth / nav_from END - 1 AS total_return
FROM g WHERE n_from > 0 AND n_to > 0
