-- Daily macro table, weekends included, each series filled forward without limit.
WITH cat AS (
  SELECT k AS name, json_extract_string(body, '$."' || k || '".TICKER') AS ticker
  FROM ticker_docs, unnest(json_keys(body)) AS t(k)),
names(name, col) AS (VALUES ('UF', 'uf'), ('DOLAR', 'usd'), ('EURO', 'eur'), ('ORO', 'gold'),
                            ('TPM', 'policy_rate'), ('UTM', 'utm')),
ranked AS (
  SELECT ticker, as_of, value,
         row_number() OVER (PARTITION BY ticker, as_of
                            ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn
  FROM macro_observations),
named AS (
  SELECT r.as_of, n.col, r.value
  FROM ranked r JOIN cat c ON r.ticker = c.ticker JOIN names n ON c.name = n.name
  WHERE r.rn = 1),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(as_of) AS TIMESTAMP), CAST(max(as_of) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS as_of
  FROM named),
wide AS (
  SELECT as_of,
         max(CASE WHEN col = 'uf' THEN value END) AS uf,
         max(CASE WHEN col = 'usd' THEN value END) AS usd,
         max(CASE WHEN col = 'eur' THEN value END) AS eur,
         max(CASE WHEN col = 'gold' THEN value END) AS gold,
         max(CASE WHEN col = 'policy_rate' THEN value END) AS policy_rate,
         max(CASE WHEN col = 'utm' THEN value END) AS utm
  FROM named WHERE value IS NOT NULL GROUP BY as_of),
grid AS (SELECT d.as_of, w.uf, w.usd, w.eur, w.gold, w.policy_rate, w.utm
         FROM days d LEFT JOIN wide w ON d.as_of = w.as_of)
SELECT as_of,
       last_value(uf IGNORE NULLS) OVER s AS uf,
       last_value(usd IGNORE NULLS) OVER s AS usd,
       last_value(eur IGNORE NULLS) OVER s AS eur,
       last_value(gold IGNORE NULLS) OVER s AS gold,
       last_value(policy_rate IGNORE NULLS) OVER s AS policy_rate,
       last_value(utm IGNORE NULLS) OVER s AS utm
FROM grid
WINDOW s AS (ORDER BY as_of ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
