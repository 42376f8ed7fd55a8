-- Index of each series on each report anchor and on the report date (the day's last row).
WITH a AS ({report_anchors}),
d AS (SELECT fund_id, series, as_of, "index" FROM ({panel_full}) p WHERE last_of_day),
x AS (
  SELECT d.fund_id, d.series, a.period, a.anchor, a.report_date, d."index" AS anchor_index
  FROM d JOIN a ON d.as_of = a.anchor),
r AS (
  SELECT d.fund_id, d.series, d.as_of AS report_date, d."index" AS report_index
  FROM d WHERE d.as_of IN (SELECT report_date FROM a))
SELECT x.*, r.report_index,
       CASE WHEN x.anchor_index = 0 THEN r.report_index * CAST('inf' AS DOUBLE)
            ELSE r.report_index / x.anchor_index END AS period_growth
FROM x LEFT JOIN r ON x.fund_id = r.fund_id AND x.series IS NOT DISTINCT FROM r.series
                  AND x.report_date = r.report_date
