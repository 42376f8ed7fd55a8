-- House fund history rows with their series ledger measures (shared fragment).
WITH h AS (SELECT * FROM ({history}) x WHERE fund_id IN (9809, 9810, 9811)),
w AS (
  SELECT *, lag(nav) OVER s AS prev_nav, lag(net_assets) OVER s AS prev_na
  FROM h
  WINDOW s AS (PARTITION BY fund_id, series
               ORDER BY {day_order})),
m AS (
  SELECT *, (units + units_out - units_in) * nav AS adj_assets,
         expenses_subject + expenses_exempt AS expenses,
         units_in - units_out AS net_units,
         (units_in - units_out) * CAST(round_even(nav, 0) AS DOUBLE) AS net_flow,
         net_assets - prev_na AS delta_assets
  FROM w)
SELECT *, fee_fixed + fee_variable + expenses AS costs,
       adj_assets + expenses AS expense_base,
       adj_assets + (fee_fixed + fee_variable + expenses) AS cost_base,
       CASE WHEN prev_nav = 0 THEN nav * dist_factor * adj_factor * 'inf'::DOUBLE
            ELSE nav * dist_factor * adj_factor / prev_nav END AS growth,
       coalesce(CASE WHEN isnan(prev_na) THEN 0.0 ELSE prev_na END, 0.0) AS prev_net_assets,
       CAST(round_even(delta_assets - net_flow, 0) AS DOUBLE) AS price_effect
FROM m
