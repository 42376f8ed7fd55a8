-- Latest statement day and latest macro day with a value.
SELECT 'statements' AS source, max(as_of) AS as_of FROM ({clean}) c
UNION ALL
SELECT 'macro' AS source, max(as_of) AS as_of FROM macro_observations WHERE value IS NOT NULL
