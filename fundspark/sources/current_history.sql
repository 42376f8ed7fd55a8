-- The valid statement of each fund, series and day: the version in the file landed last.
WITH files AS (
  SELECT path AS source_file, max(CAST(modified_at AS TIMESTAMP)) AS landed_at
  FROM landed_files
  WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'ffmm.*\.txt') AND length >= 1000
  GROUP BY path),
lines AS (
  SELECT DISTINCT s.* EXCLUDE (manager_name, as_of_text, inst_flag, pension_flag, adj_factor, dist_factor),
         CAST(try_strptime(as_of_text, '%Y%m%d') AS DATE) AS as_of, landed_at,
         CASE inst_flag WHEN 'S' THEN TRUE WHEN 'N' THEN FALSE END AS has_institutional,
         CASE pension_flag WHEN 'S' THEN TRUE WHEN 'N' THEN FALSE END AS pension,
         coalesce(adj_factor, 1.0) AS adj_factor, coalesce(dist_factor, 1.0) AS dist_factor,
         CAST(fund_id AS VARCHAR) || '-' || series AS series_key
  FROM statement_rows s JOIN files USING (source_file)
  WHERE regexp_full_match(as_of_text, '[0-9]{8}') AND try_strptime(as_of_text, '%Y%m%d') IS NOT NULL
    AND fund_id IS NOT NULL AND series IS NOT NULL),
latest AS (
  SELECT * FROM lines
  QUALIFY rank() OVER (PARTITION BY fund_id, series, as_of ORDER BY landed_at DESC, source_file DESC) = 1)
SELECT
  max(manager_id) AS manager_id, fund_id, as_of, max(total_assets) AS total_assets,
  max(currency) AS currency, max(has_institutional) AS has_institutional,
  max(invested_in_funds) AS invested_in_funds, series, max(units_in) AS units_in,
  max(units_out) AS units_out, max(units) AS units, max(nav) AS nav,
  max(net_assets) AS net_assets, max(holders) AS holders, max(inst_holders) AS inst_holders,
  max(pension) AS pension, max(fee_fixed) AS fee_fixed, max(fee_variable) AS fee_variable,
  max(expenses_subject) AS expenses_subject, max(expenses_exempt) AS expenses_exempt,
  max(commission_in) AS commission_in, max(commission_out) AS commission_out,
  max(adj_factor) AS adj_factor, max(dist_factor) AS dist_factor, max(series_key) AS series_key,
  max(landed_at) AS landed_at, count(*) > 1 AS conflicting
FROM latest
GROUP BY fund_id, series, as_of
