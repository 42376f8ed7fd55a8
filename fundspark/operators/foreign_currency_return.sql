-- Period return in dollars from the peso return and the dollar rate at both ends.
WITH pr AS (SELECT * FROM ({period_index}) p WHERE period_growth IS NOT NULL),
m AS ({macro_table})
SELECT pr.fund_id, pr.series, pr.period, pr.period_growth - 1 AS clp_return,
       CASE WHEN t.usd = 0 THEN pr.period_growth * a.usd * CAST('inf' AS DOUBLE)
            ELSE pr.period_growth * a.usd / t.usd END - 1 AS usd_return
FROM pr LEFT JOIN m a ON a.as_of = pr.anchor LEFT JOIN m t ON t.as_of = pr.report_date
