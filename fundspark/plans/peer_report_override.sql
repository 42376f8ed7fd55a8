-- Peer report over the override universe, for the balanced categories with each moved house
-- fund's default category replaced by its target.
WITH s AS ({peer_summary}),
t AS ({category_name_lookup}),
d(category, house_fund) AS (VALUES ('BALANCEADO CONSERVADOR', 9810),
                                   ('BALANCEADO MODERADO', 9809),
                                   ('BALANCEADO AGRESIVO', 9811)),
reported AS (SELECT coalesce(t.category, d.category) AS category
             FROM d LEFT JOIN t ON t.fund_id = d.house_fund)
SELECT category, period, report_date, peer_count, peer_mean, bench_fund_id, bench_growth,
       bench_rank, delta
FROM s WHERE category IN (SELECT category FROM reported)
