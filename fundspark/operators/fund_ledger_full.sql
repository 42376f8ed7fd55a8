-- Fund ledger sums (shared fragment).
SELECT fund_id, as_of,
       coalesce(sum(units), 0) AS units, coalesce(sum(net_assets), 0) AS net_assets,
       coalesce(sum(holders), 0) AS holders, coalesce(sum(fee_fixed), 0) AS fee_fixed,
       coalesce(sum(fee_variable), 0) AS fee_variable, coalesce(sum(expenses), 0) AS expenses,
       coalesce(sum(costs), 0) AS costs, coalesce(sum(expense_base), 0) AS expense_base,
       coalesce(sum(cost_base), 0) AS cost_base, coalesce(sum(net_flow), 0) AS net_flow,
       coalesce(sum(prev_net_assets), 0) AS prev_net_assets,
       coalesce(sum(price_effect), 0) AS price_effect
FROM ({series_ledger_full}) l GROUP BY fund_id, as_of
