-- Peer count, peer mean, benchmark growth and benchmark rank per category and period.
SELECT category, period, peer_count, peer_mean, bench_growth, bench_rank
FROM ({peer_summary}) s
