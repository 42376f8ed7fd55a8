-- Per category, period and peer series: growth, benchmark growth, relative, rank, peer stats.
SELECT category, period, fund_id, series, period_growth, bench_growth, relative, rank,
       peer_count, peer_mean
FROM ({peer_detail_full}) d
