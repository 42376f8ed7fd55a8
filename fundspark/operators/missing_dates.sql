-- Calendar days from 2016-01-01 to 2025-06-30 without any statement row.
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) AS t(d))
SELECT as_of, CAST(year(as_of) AS INTEGER) AS year
FROM days
WHERE NOT EXISTS (SELECT 1 FROM ({clean}) c WHERE c.as_of = days.as_of)
