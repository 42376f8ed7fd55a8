-- Fund days after 2024-04-01 whose annual expense ratio reaches 0.5 %, over all funds.
WITH h AS (SELECT * FROM ({history}) x),
f AS (
  SELECT fund_id, as_of,
         coalesce(sum(expenses_subject + expenses_exempt), 0) AS expenses,
         coalesce(sum((units + units_out - units_in) * nav + (expenses_subject + expenses_exempt)),
                  0) AS expense_base
  FROM h GROUP BY fund_id, as_of),
r AS (
  SELECT fund_id, as_of, CASE WHEN expense_base = 0 THEN 100 * expenses * 'inf'::DOUBLE
                              ELSE 100 * expenses / expense_base END AS e
  FROM f),
a AS (SELECT fund_id, as_of, CASE WHEN e IS NULL OR isnan(e) THEN 0.0 ELSE e END * 366 AS expense_annual
      FROM r)
SELECT fund_id, as_of, expense_annual, expense_annual - 0.5 AS excess
FROM a WHERE as_of > DATE '2024-04-01' AND expense_annual >= 0.5
