-- Return to the latest day of each series on each return-table anchor.
WITH r AS (SELECT * FROM ({latest_returns_full}) x WHERE last_of_day),
a AS ({matrix_anchors})
SELECT a.period, r.as_of, r.fund_id, r.series,
       CAST(r.fund_id AS VARCHAR) || ' - ' || r.series AS label, r.ret
FROM r JOIN a ON r.as_of = a.anchor
