-- The single-file history after a first merge into an empty store.
SELECT fund_id, series, as_of, manager_id, currency, nav, units, net_assets, series_key
FROM ({update_history}) h
