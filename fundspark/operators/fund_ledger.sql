-- Daily ledger per house fund with a proxy NAV.
SELECT *, CAST(round_even(CASE WHEN units = 0 THEN net_assets * 'inf'::DOUBLE
                               ELSE net_assets / units END, 4) AS DOUBLE) AS proxy_nav
FROM ({fund_ledger_full}) f
