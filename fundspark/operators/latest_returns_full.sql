-- Panel rows of series present on the panel's latest day, with the return to that day.
WITH p AS ({panel_full}),
l AS (SELECT max(as_of) AS d FROM p),
li AS (SELECT p.fund_id, p.series, p."index" AS latest_index
       FROM p, l WHERE p.as_of = l.d AND p.last_of_day)
SELECT p.*,
       CASE WHEN p."index" = 0 THEN li.latest_index * CAST('inf' AS DOUBLE)
            ELSE li.latest_index / p."index" END - 1 AS ret
FROM p JOIN li ON p.fund_id = li.fund_id AND p.series IS NOT DISTINCT FROM li.series
