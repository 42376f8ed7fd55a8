-- Retail series of the three balanced categories with each category's benchmark.
WITH b(category, bench_fund_id) AS (VALUES ('BALANCEADO CONSERVADOR', 9810),
                                          ('BALANCEADO MODERADO', 9809),
                                          ('BALANCEADO AGRESIVO', 9811)),
l AS ({latest_snapshot})
SELECT l.category, max(l.category_id) AS category_id, l.fund_id, l.series,
       CAST(b.bench_fund_id AS BIGINT) AS bench_fund_id, 'B' AS bench_series
FROM l JOIN b ON l.category = b.category
WHERE upper(l.investor_type) = 'RETAIL / PEQUEÑO INVERSOR'
GROUP BY l.category, l.fund_id, l.series, b.bench_fund_id
