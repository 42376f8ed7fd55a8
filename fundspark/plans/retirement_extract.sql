-- Trailing year of NAVs of the house funds' retirement series.
WITH b AS ({retirement_bound})
SELECT fund_id, series, as_of, nav FROM ({history}) h, b
WHERE fund_id IN (9809, 9810, 9811) AND series IN ('APV', 'APV-FREE') AND as_of > b.bound
