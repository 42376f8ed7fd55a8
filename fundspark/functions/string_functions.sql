-- Flag mapping, key building and text cleanup over every statement line.
WITH r AS (
  SELECT *, CAST(fund_id AS VARCHAR) || '-' || series AS k,
         string_split(rtrim(manager_name), ' ')[-1] AS w
  FROM statement_rows)
SELECT CASE WHEN inst_flag = 'S' THEN TRUE WHEN inst_flag = 'N' THEN FALSE END AS inst,
       k AS series_key, CAST(fund_id AS VARCHAR) || ' - ' || series AS label,
       upper(manager_name) AS name_upper,
       upper(left(w, 1)) || lower(substr(w, 2)) AS heading,
       CASE WHEN strpos(k, '-') > 0 THEN substr(k, strpos(k, '-') + 1) END AS series_tail
FROM r
