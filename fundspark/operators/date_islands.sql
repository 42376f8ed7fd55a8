-- Runs of consecutive statement days cut into ranges of at most 30 days.
WITH d AS (SELECT DISTINCT as_of FROM ({clean}) c),
i AS (SELECT as_of, as_of - CAST(row_number() OVER (ORDER BY as_of) AS INTEGER) AS island FROM d),
k AS (SELECT as_of, island,
             floor(datediff('day', min(as_of) OVER (PARTITION BY island), as_of) / 30) AS chunk
      FROM i)
SELECT min(as_of) AS range_start, max(as_of) AS range_end, CAST(count(*) AS INTEGER) AS days
FROM k GROUP BY island, chunk
