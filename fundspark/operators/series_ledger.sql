-- Daily ledger per house fund series.
SELECT fund_id, series, as_of, adj_assets, expenses, costs, expense_base, cost_base, net_units,
       net_flow, growth, prev_net_assets, delta_assets, price_effect
FROM ({series_ledger_full}) l
