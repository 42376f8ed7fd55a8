-- Expense and cost ratios per house fund and day, from the fund sums, with the 0.5 % cap test.
SELECT fund_id, as_of, expense_daily, expense_annual, cost_daily, cost_annual, cap,
       allowance_annual, allowance_daily, compliant
FROM ({fund_ratios_full}) r
