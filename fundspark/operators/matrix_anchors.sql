-- Return-table anchors counted back from the latest statement day.
WITH r AS (SELECT max(as_of) AS d FROM ({clean}) c)
SELECT 'OM' AS period, d AS anchor FROM r
UNION ALL SELECT '1M', last_day(CAST(d - INTERVAL 1 MONTH AS DATE)) FROM r
UNION ALL SELECT '3M', last_day(CAST(d - INTERVAL 3 MONTH AS DATE)) FROM r
UNION ALL SELECT '6M', last_day(CAST(d - INTERVAL 6 MONTH AS DATE)) FROM r
UNION ALL SELECT 'YTD', make_date(year(d) - 1, 12, 31) FROM r
UNION ALL SELECT '1Y', CAST(d - INTERVAL 12 MONTH AS DATE) FROM r
UNION ALL SELECT '3Y', CAST(d - INTERVAL 36 MONTH AS DATE) FROM r
UNION ALL SELECT '5Y', CAST(d - INTERVAL 60 MONTH AS DATE) FROM r
