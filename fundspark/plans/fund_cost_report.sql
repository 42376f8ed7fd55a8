-- Fund cost ratios of the house funds with the fund ledger's net assets and costs.
SELECT fund_id, as_of, net_assets, costs, expense_annual, cost_annual, cap, compliant
FROM ({fund_ratios_full}) r
