-- Rounding, IEEE division, fills and products over every statement line.
WITH r AS (
  SELECT *, CASE WHEN units = 0 THEN net_assets * 'inf'::DOUBLE ELSE net_assets / units END AS ratio
  FROM statement_rows)
SELECT CAST(round_even(nav, 0) AS DOUBLE) AS nav_r0, CAST(round_even(nav, 4) AS DOUBLE) AS nav_r4,
       ratio, CASE WHEN ratio IS NULL OR isnan(ratio) THEN 0.0 ELSE ratio END AS ratio_filled,
       coalesce(adj_factor, 1.0) AS adj,
       coalesce(adj_factor, 1.0) * coalesce(dist_factor, 1.0) AS factor,
       fee_fixed + fee_variable + expenses_subject + expenses_exempt AS fee_sum
FROM r
