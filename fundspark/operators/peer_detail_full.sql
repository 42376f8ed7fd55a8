-- Peer rows of each reported category with the benchmark's growth, relative return and rank.
WITH pr AS (SELECT * FROM ({period_index}) p WHERE period <> '0M'),
u AS ({peer_universe}),
d AS (
  SELECT u.category, pr.report_date, pr.period, pr.fund_id, pr.series, pr.period_growth,
         u.bench_fund_id, u.bench_series, b.period_growth AS bench_growth,
         b.anchor_index AS bench_index
  FROM pr JOIN u ON pr.fund_id = u.fund_id AND pr.series = u.series
  LEFT JOIN pr b ON b.fund_id = u.bench_fund_id AND b.series = u.bench_series
                AND b.period = pr.period AND b.report_date = pr.report_date),
r AS (
  SELECT *, CASE WHEN period_growth = 0 THEN bench_growth * CAST('inf' AS DOUBLE)
                 ELSE bench_growth / period_growth END AS relative
  FROM d)
SELECT *,
       CASE WHEN relative IS NULL THEN NULL
            ELSE CAST(rank() OVER (PARTITION BY report_date, category, period
                                   ORDER BY relative ASC NULLS LAST) AS INTEGER) END AS rank,
       count(*) OVER (PARTITION BY report_date, category, period) AS peer_count,
       avg(period_growth) OVER (PARTITION BY report_date, category, period) AS peer_mean
FROM r
