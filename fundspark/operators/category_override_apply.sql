-- Peer universe after moving the funds of override request 1 into their target categories.
WITH t AS ({category_name_lookup}),
l AS ({latest_snapshot}),
b(category, bench_fund_id) AS (VALUES ('BALANCEADO CONSERVADOR', 9810),
                                      ('BALANCEADO MODERADO', 9809),
                                      ('BALANCEADO AGRESIVO', 9811)),
retail AS (SELECT * FROM l WHERE upper(investor_type) = 'RETAIL / PEQUEÑO INVERSOR'),
wanted AS (
  SELECT category, category_id, fund_id, series FROM retail
  WHERE category IN (SELECT category FROM b)
  UNION ALL
  SELECT category, category_id, fund_id, series FROM retail
  WHERE category_id IN (SELECT category_id FROM t)
  UNION ALL
  SELECT category, category_id, fund_id, series FROM retail
  WHERE fund_id IN (SELECT fund_id FROM t)),
moved AS (
  SELECT coalesce(t.category, w.category) AS category,
         coalesce(t.category_id, w.category_id) AS category_id, w.fund_id, w.series
  FROM wanted w LEFT JOIN t ON w.fund_id = t.fund_id)
SELECT m.category, max(m.category_id) AS category_id, m.fund_id, m.series,
       max(coalesce(tb.fund_id, b.bench_fund_id)) AS bench_fund_id,
       max(CASE WHEN tb.fund_id IS NOT NULL OR b.bench_fund_id IS NOT NULL THEN 'B' END)
         AS bench_series
FROM moved m LEFT JOIN t tb ON m.category = tb.category LEFT JOIN b ON m.category = b.category
GROUP BY m.category, m.fund_id, m.series
