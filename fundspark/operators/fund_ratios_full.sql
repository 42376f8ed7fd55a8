-- Fund ledger sums with expense and cost ratios and the 0.5 % cap test, per house fund and day.
WITH r AS (
  SELECT *, CASE WHEN expense_base = 0 THEN 100 * expenses * 'inf'::DOUBLE
                 ELSE 100 * expenses / expense_base END AS e,
            CASE WHEN cost_base = 0 THEN 100 * costs * 'inf'::DOUBLE
                 ELSE 100 * costs / cost_base END AS k
  FROM ({fund_ledger_full}) l),
d AS (
  SELECT *, CASE WHEN e IS NULL OR isnan(e) THEN 0.0 ELSE e END AS expense_daily,
            CASE WHEN prev_net_assets <= 0 THEN 0.0
                 WHEN k IS NULL OR isnan(k) THEN 0.0 ELSE k END AS cost_daily
  FROM r)
SELECT fund_id, as_of, net_assets, costs, expense_daily, expense_daily * 366 AS expense_annual,
       cost_daily, cost_daily * 366 AS cost_annual,
       CASE WHEN as_of > DATE '2024-04-01' THEN 0.5 ELSE 0.0 END AS cap,
       0.5 * expense_base / 99.5 AS allowance_annual,
       0.5 * expense_base / 99.5 / 366 AS allowance_daily,
       expense_daily * 366 < 0.5 AS compliant
FROM d
