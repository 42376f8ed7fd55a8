-- Per category and period: peer count and mean, benchmark growth, rank and margin.
WITH d AS ({peer_detail_full}),
first_bench AS (
  SELECT report_date, category, period, rank AS first_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY report_date, category, period
                                 ORDER BY series) AS rn
    FROM d WHERE fund_id = bench_fund_id AND series IS NOT NULL) f
  WHERE rn = 1),
s AS (
  SELECT report_date, category, period, bench_fund_id, count(*) AS peer_count,
         avg(period_growth) AS peer_mean, max(bench_growth) AS bench_growth,
         bool_or(fund_id = bench_fund_id AND series = bench_series) AS has_bench
  FROM d GROUP BY report_date, category, period, bench_fund_id)
SELECT s.category, s.period, s.report_date, s.peer_count, s.peer_mean, s.bench_fund_id,
       s.bench_growth,
       CASE WHEN s.has_bench THEN CAST(f.first_rank AS INTEGER) END AS bench_rank,
       s.bench_growth - s.peer_mean AS delta
FROM s LEFT JOIN first_bench f ON s.report_date = f.report_date AND s.category = f.category
                              AND s.period = f.period
