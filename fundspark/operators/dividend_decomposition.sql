-- Daily change in assets split into flow, dividend paid and price profit.
WITH w AS (
  SELECT *, lag(net_assets) OVER (PARTITION BY fund_id, series
      ORDER BY {day_order}) AS prev_na
  FROM ({history}) h)
SELECT fund_id, series, as_of, (dist_factor - 1) * nav AS dividend,
       (dist_factor - 1) * nav * units AS paid, net_assets - prev_na AS delta_assets,
       (units_in - units_out) * nav AS flow,
       net_assets - prev_na - (units_in - units_out) * nav - (dist_factor - 1) * nav * units AS profit
FROM w
