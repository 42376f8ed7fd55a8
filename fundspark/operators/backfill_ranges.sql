-- Missing days as numbered ranges of at most 30 days that never cross a year end.
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) AS t(d)),
m AS (SELECT as_of, year(as_of) AS year FROM days
      WHERE NOT EXISTS (SELECT 1 FROM ({clean}) c WHERE c.as_of = days.as_of)),
i AS (SELECT as_of, year,
             as_of - CAST(row_number() OVER (PARTITION BY year ORDER BY as_of) AS INTEGER) AS island
      FROM m),
k AS (SELECT *, floor(datediff('day', min(as_of) OVER (PARTITION BY year, island), as_of) / 30)
                AS chunk
      FROM i),
r AS (SELECT min(as_of) AS range_start, max(as_of) AS range_end,
             CAST(count(*) AS INTEGER) AS days
      FROM k GROUP BY year, island, chunk)
SELECT CAST(row_number() OVER (ORDER BY range_start) AS INTEGER) AS range_no,
       range_start, range_end, days
FROM r
