-- Report date (month end before the latest statement day) and its labelled anchors.
WITH r AS (SELECT CAST(date_trunc('month', max(as_of)) - INTERVAL 1 DAY AS DATE) AS report_date
           FROM ({clean}) c),
p(period, n) AS (VALUES ('0M', 0), ('1M', 1), ('3M', 3), ('6M', 6), ('1Y', 12), ('3Y', 36),
                        ('5Y', 60), ('YTD', -1))
SELECT period,
       CASE WHEN n < 0 THEN make_date(year(report_date) - 1, 12, 31)
            ELSE CAST(report_date - to_months(n) AS DATE) END AS anchor,
       report_date
FROM r, p
