-- Flattened category rows stamped with their fetch day and that day's latest fetch time.
WITH flat AS ({category_feed_flatten}),
stamp AS (SELECT strftime(fetched_at, '%Y%m%d') AS snapshot_id, max(fetched_at) AS snapshot_ts
          FROM category_docs GROUP BY 1)
SELECT s.snapshot_id, s.snapshot_ts, f.category, f.category_id, f.fund_id, f.series,
       f.investor_type, f.manager, f.month
FROM flat f JOIN stamp s ON strftime(f.snapshot_ts, '%Y%m%d') = s.snapshot_id
