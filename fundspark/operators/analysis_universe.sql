-- History rows from 2019-01-01 with a known currency.
SELECT fund_id, series, as_of, manager_id, currency, units_in, units_out, units, nav,
       net_assets, adj_factor, dist_factor
FROM ({history}) h
WHERE as_of >= DATE '2019-01-01' AND currency IS NOT NULL AND currency <> 'MONEDA NO DEF.'
