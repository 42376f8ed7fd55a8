-- Lower bound of the retirement extracts: latest house-fund day minus one year.
SELECT CAST(max(as_of) - INTERVAL 12 MONTH AS DATE) AS bound
FROM ({history}) h WHERE fund_id IN (9809, 9810, 9811)
