-- Date expressions over every statement line; "today" is the latest statement day.
WITH t AS (SELECT max(as_of) AS today FROM ({clean}) c),
r AS (SELECT as_of_text,
             CASE WHEN regexp_full_match(as_of_text, '[0-9]{8}')
                  THEN CAST(try_strptime(as_of_text, '%Y%m%d') AS DATE) END AS as_of
      FROM statement_rows)
SELECT as_of_text, as_of, strftime(as_of, '%d/%m/%Y') AS cmf_text,
       CAST(year(as_of) AS INTEGER) AS year,
       CAST(as_of - INTERVAL 1 MONTH AS DATE) AS minus_1m,
       CAST(as_of - INTERVAL 12 MONTH AS DATE) AS minus_1y,
       make_date(year(as_of) - 1, 12, 31) AS prev_year_end,
       CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS prev_month_end,
       coalesce(date_trunc('month', as_of) = date_trunc('month', today), FALSE) AS same_month
FROM r, t
