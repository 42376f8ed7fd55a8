-- Typed statement rows: lines whose day is exactly eight digits of a real date.
SELECT manager_id, fund_id, CAST(try_strptime(as_of_text, '%Y%m%d') AS DATE) AS as_of,
       total_assets, currency,
       CASE WHEN inst_flag = 'S' THEN TRUE WHEN inst_flag = 'N' THEN FALSE END AS has_institutional,
       invested_in_funds, series, units_in, units_out, units, nav, net_assets, holders,
       inst_holders,
       CASE WHEN pension_flag = 'S' THEN TRUE WHEN pension_flag = 'N' THEN FALSE END AS pension,
       fee_fixed, fee_variable, expenses_subject, expenses_exempt, commission_in, commission_out,
       coalesce(adj_factor, 1.0) AS adj_factor, coalesce(dist_factor, 1.0) AS dist_factor,
       CAST(fund_id AS VARCHAR) || '-' || series AS series_key
FROM statement_rows
WHERE regexp_full_match(as_of_text, '[0-9]{8}') AND try_strptime(as_of_text, '%Y%m%d') IS NOT NULL
