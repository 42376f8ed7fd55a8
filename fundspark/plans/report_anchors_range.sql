-- Anchors of twelve monthly reports: the month ends of the year ending with the month
-- before the latest statement day.
WITH l AS (SELECT CAST(date_trunc('month', max(as_of)) - INTERVAL 1 DAY AS DATE) AS d
           FROM ({clean}) c),
months AS (SELECT CAST(last_day(CAST(date_trunc('month', d) - to_months(k) AS DATE)) AS DATE)
                  AS report_date
           FROM l, range(12) t(k)),
p(period, n) AS (VALUES ('0M', 0), ('1M', 1), ('3M', 3), ('6M', 6), ('1Y', 12), ('3Y', 36),
                        ('5Y', 60), ('YTD', -1))
SELECT period,
       CASE WHEN n < 0 THEN make_date(year(report_date) - 1, 12, 31)
            ELSE CAST(report_date - to_months(n) AS DATE) END AS anchor,
       report_date
FROM months, p
