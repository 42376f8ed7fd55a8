-- Each peer series' period growth next to its category benchmark's.
SELECT category, period, fund_id, series, period_growth, bench_growth, bench_index, relative
FROM ({peer_detail_full}) d
