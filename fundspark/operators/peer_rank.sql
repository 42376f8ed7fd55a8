-- Rank of each peer series' relative return within its category and period.
SELECT category, period, fund_id, series, relative, rank FROM ({peer_detail_full}) d
