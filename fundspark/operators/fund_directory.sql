-- Registry funds next to the statement coverage of each fund, one row per fund id.
WITH reg AS (
  SELECT DISTINCT * FROM ({fund_registry_scan}) r WHERE fund_id IS NOT NULL),
pick AS (
  SELECT *,
         row_number() OVER (PARTITION BY fund_id ORDER BY
           deposit_date DESC NULLS LAST, registry_no DESC NULLS LAST, manager_id DESC NULLS LAST,
           fund_name DESC NULLS LAST, fund_type DESC NULLS LAST, start_date DESC NULLS LAST,
           end_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY fund_id) AS registry_lines
  FROM reg),
h AS (SELECT * FROM ({history}) x WHERE fund_id IS NOT NULL),
last_day AS (SELECT fund_id, max(as_of) AS d FROM h GROUP BY fund_id),
cov AS (
  SELECT h.fund_id, min(h.as_of) AS first_statement, max(h.as_of) AS last_statement,
         count(DISTINCT h.series) AS series_count,
         sum(h.net_assets) FILTER (WHERE h.as_of = l.d) AS last_net_assets
  FROM h JOIN last_day l ON h.fund_id = l.fund_id
  GROUP BY h.fund_id)
SELECT coalesce(p.fund_id, c.fund_id) AS fund_id, p.manager_id, p.fund_name, p.fund_type,
       p.currency, p.start_date, p.end_date, p.registry_lines, c.first_statement,
       c.last_statement, c.series_count, c.last_net_assets,
       p.fund_id IS NOT NULL AS in_registry, c.fund_id IS NOT NULL AS has_statements,
       coalesce(c.last_statement > p.end_date, false) AS after_end
FROM (SELECT * FROM pick WHERE rn = 1) p
FULL OUTER JOIN cov c ON p.fund_id = c.fund_id
