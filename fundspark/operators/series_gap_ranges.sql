-- Per series, runs of days inside its life without a row.
WITH d AS (SELECT DISTINCT fund_id, series, as_of FROM ({clean}) c),
l AS (SELECT *, lag(as_of) OVER (PARTITION BY fund_id, series ORDER BY as_of) AS prev FROM d)
SELECT fund_id, series, prev + 1 AS gap_start, as_of - 1 AS gap_end,
       CAST(datediff('day', prev, as_of) - 1 AS INTEGER) AS days
FROM l WHERE datediff('day', prev, as_of) > 1
