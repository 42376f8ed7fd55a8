-- Registry lines split into eleven typed fields.
WITH k AS (
  SELECT string_split(replace(line, '$$', ''), ';') AS p
  FROM fund_registry_lines
  WHERE trim(line) <> '' AND NOT starts_with(line, 'RUN_ADM;'))
SELECT TRY_CAST(trim(p[1]) AS BIGINT) AS manager_id, p[2] AS manager_name,
       TRY_CAST(trim(p[3]) AS BIGINT) AS fund_id, p[4] AS fund_name, p[5] AS short_name,
       CAST(try_strptime(trim(p[6]), '%d/%m/%Y') AS DATE) AS deposit_date, p[7] AS registry_no,
       p[8] AS fund_type, CAST(try_strptime(trim(p[9]), '%d/%m/%Y') AS DATE) AS start_date,
       CAST(try_strptime(trim(p[10]), '%d/%m/%Y') AS DATE) AS end_date, p[11] AS currency
FROM k
