-- The name of each manager: the spelling on most lines, of equals the first in code-point order.
WITH counted AS (
  SELECT manager_id, nullif(trim(manager_name, ' '), '') AS name, count(*) AS lines
  FROM statement_rows WHERE manager_id IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY name IS NULL, lines DESC, name) AS place
  FROM counted)
SELECT manager_id, max(CASE WHEN place = 1 THEN name END) AS manager_name, count(name) AS spellings
FROM ranked GROUP BY manager_id
