-- Monthly peer reports of a year of report months, stacked by report date.
SELECT report_date, category, period, peer_count, peer_mean, bench_growth, bench_rank, delta
FROM ({peer_summary}) s
