-- Full panel in pesos with the value columns and a flag on each day's last row in series order.
WITH h AS (
  SELECT * FROM ({history}) x
  WHERE as_of >= DATE '2019-01-01' AND currency IS NOT NULL AND currency <> 'MONEDA NO DEF.'),
m AS ({macro_table}),
rates AS (
  SELECT as_of, 'PROM' AS currency, usd AS fx FROM m WHERE usd IS NOT NULL
  UNION ALL
  SELECT as_of, 'EUR' AS currency, eur AS fx FROM m WHERE eur IS NOT NULL),
j AS (
  SELECT h.*, rates.fx AS fx_matched
  FROM h LEFT JOIN rates ON h.currency = rates.currency AND h.as_of = rates.as_of),
c AS (
  SELECT *, last_value(fx_matched IGNORE NULLS) OVER (
           PARTITION BY fund_id, series ORDER BY {day_order}
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx_carried
  FROM j),
p AS (
  SELECT *, coalesce(fx_carried, 1.0) AS fx,
         CASE WHEN fx_matched IS NOT NULL THEN 'matched'
              WHEN fx_carried IS NOT NULL THEN 'carried' ELSE 'default' END AS fx_source,
         nav * coalesce(fx_carried, 1.0) AS nav_clp, adj_factor * dist_factor AS factor
  FROM c),
g AS (
  SELECT *, lag(nav_clp) OVER (PARTITION BY fund_id, series ORDER BY {day_order}) AS prev_nav_clp
  FROM p),
r AS (
  SELECT *, CASE WHEN prev_nav_clp IS NULL OR prev_nav_clp = 0 THEN 1.0
                 ELSE nav_clp * factor / prev_nav_clp END AS growth_clp
  FROM g),
k AS (
  SELECT *, product(growth_clp) OVER (
           PARTITION BY fund_id, series ORDER BY {day_order}
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM r)
SELECT *, CASE WHEN growth_clp IS NULL OR running IS NULL OR isnan(running) THEN 1.0
               ELSE running END AS "index",
       coalesce(lead(as_of) OVER (PARTITION BY fund_id, series ORDER BY {day_order}) <> as_of,
                true) AS last_of_day
FROM k
