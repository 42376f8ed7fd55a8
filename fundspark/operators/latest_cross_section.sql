-- Index of every series on the panel's latest day (the day's last row).
WITH p AS ({panel_full}), l AS (SELECT max(as_of) AS d FROM p)
SELECT p.fund_id, p.series, p.as_of, p."index" FROM p, l WHERE p.as_of = l.d AND p.last_of_day
