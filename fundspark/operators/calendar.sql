-- Every day from the first to the last statement day.
SELECT CAST(unnest(generate_series(CAST(min(as_of) AS TIMESTAMP), CAST(max(as_of) AS TIMESTAMP),
                                   INTERVAL 1 DAY)) AS DATE) AS as_of
FROM ({clean}) c
