-- Monthly peer comparison per category and period.
SELECT category, period, report_date, peer_count, peer_mean, bench_fund_id, bench_growth,
       bench_rank, delta
FROM ({peer_summary}) s
