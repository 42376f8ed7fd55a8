-- Peso flow, assets and profit of every panel row.
WITH p AS (
  SELECT *, nav_clp * factor AS adj_nav_clp, units_in - units_out AS net_units
  FROM ({panel_full}) x),
q AS (
  SELECT *, net_units * adj_nav_clp AS flow_clp, units * adj_nav_clp AS assets_clp FROM p),
r AS (
  SELECT *, lag(assets_clp) OVER (PARTITION BY fund_id, series ORDER BY {day_order}) AS prev
  FROM q)
SELECT fund_id, series, as_of, adj_nav_clp, net_units, flow_clp, assets_clp,
       assets_clp - (CASE WHEN prev IS NULL OR isnan(prev) THEN 0.0 ELSE prev END) AS delta_clp,
       assets_clp - (CASE WHEN prev IS NULL OR isnan(prev) THEN 0.0 ELSE prev END) - flow_clp
         AS profit_clp
FROM r
