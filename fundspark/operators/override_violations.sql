-- Violations of override request 1.
WITH m AS (SELECT DISTINCT request_id, fund_id, category_id FROM category_overrides
           WHERE request_id = 1),
l AS ({latest_snapshot}),
pairs AS (SELECT DISTINCT category_id, category FROM l
          WHERE upper(investor_type) = 'RETAIL / PEQUEÑO INVERSOR'),
d(category, house_fund) AS (VALUES ('BALANCEADO CONSERVADOR', 9810), ('BALANCEADO MODERADO', 9809),
                                   ('BALANCEADO AGRESIVO', 9811)),
v AS (
  SELECT request_id, category_id, 'shared_target' AS violation FROM m
  GROUP BY request_id, category_id HAVING count(DISTINCT fund_id) >= 2
  UNION
  SELECT m.request_id, m.category_id, 'default_of_house_fund'
  FROM m JOIN pairs p ON m.category_id = p.category_id JOIN d ON p.category = d.category
  WHERE d.house_fund <> m.fund_id AND d.house_fund NOT IN (SELECT fund_id FROM m)
  UNION
  SELECT request_id, category_id, 'no_retail_rows' FROM m
  WHERE category_id NOT IN (SELECT category_id FROM pairs))
SELECT request_id, category_id, violation FROM v
