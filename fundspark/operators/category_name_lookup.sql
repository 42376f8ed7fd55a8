-- Category names of the targets of override request 1.
WITH m AS (SELECT DISTINCT request_id, fund_id, category_id FROM category_overrides
           WHERE request_id = 1),
l AS ({latest_snapshot}),
names AS (SELECT category_id, max(category) AS category FROM l
          WHERE upper(investor_type) = 'RETAIL / PEQUEÑO INVERSOR' GROUP BY category_id)
SELECT m.fund_id, m.category_id, n.category FROM m JOIN names n ON m.category_id = n.category_id
