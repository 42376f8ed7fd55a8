-- Rows of the newest category snapshot; fresh when it is from the latest statement month.
WITH flat AS ({category_feed_flatten}),
stamp AS (SELECT strftime(fetched_at, '%Y%m%d') AS snapshot_id, max(fetched_at) AS snapshot_ts
          FROM category_docs GROUP BY 1),
snap AS (SELECT s.snapshot_id, s.snapshot_ts, f.category, f.category_id, f.fund_id, f.series,
                f.investor_type
         FROM flat f JOIN stamp s ON strftime(f.snapshot_ts, '%Y%m%d') = s.snapshot_id),
t AS (SELECT max(as_of) AS today FROM ({clean}) c)
SELECT snapshot_id, category, category_id, fund_id, series, investor_type,
       date_trunc('month', snapshot_ts) = date_trunc('month', today) AS is_fresh
FROM snap, t
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM stamp)
