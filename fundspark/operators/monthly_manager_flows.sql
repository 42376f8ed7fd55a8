-- Monthly net flow, month-end net assets and series count per manager, pesos only.
WITH h AS (SELECT *, CAST(date_trunc('month', as_of) AS DATE) AS month
           FROM ({history}) x WHERE currency = 'PESOS'),
d AS (SELECT manager_id, month, as_of,
             sum((units_in - units_out) * CAST(round_even(nav, 0) AS DOUBLE)) AS flow,
             sum(net_assets) AS net_assets
      FROM h GROUP BY manager_id, month, as_of),
m AS (SELECT manager_id, month, sum(flow) AS flow, arg_max_null(net_assets, as_of) AS net_assets
      FROM d GROUP BY manager_id, month),
s AS (SELECT manager_id, month, count(DISTINCT (fund_id, series)) AS series
      FROM h GROUP BY manager_id, month)
SELECT m.manager_id, m.month, m.flow, m.net_assets, s.series
FROM m JOIN s ON m.manager_id IS NOT DISTINCT FROM s.manager_id AND m.month = s.month
