-- The whole stored history (no date bounds), projected.
SELECT fund_id, series, as_of, manager_id, nav, units, net_assets, year
FROM ({update_history}) h
