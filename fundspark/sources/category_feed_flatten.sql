-- One row per listed series of every category document, text upper-cased.
WITH e AS (
  SELECT doc_id, categoria AS category, num_categoria AS category_id, fetched_at,
         unnest(rows) AS r
  FROM category_docs),
u AS (SELECT *, upper(r.FondoFull) AS ff FROM e)
SELECT doc_id, category, category_id, TRY_CAST(upper(r.Run) AS BIGINT) AS fund_id,
       CASE WHEN strpos(ff, '-') > 0 THEN substr(ff, strpos(ff, '-') + 1) END AS series,
       ff AS fund_series, upper(r.Fondo) AS fund_name, upper(r.Moneda) AS currency,
       upper(r.Tipoinv) AS investor_type, upper(r.adm) AS manager,
       strftime(fetched_at, '%Y-%m') AS month, fetched_at AS snapshot_ts
FROM u
