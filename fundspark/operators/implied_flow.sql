-- Flow implied by the change in units outstanding next to the reported flow.
WITH w AS (
  SELECT *, lag(units) OVER (PARTITION BY fund_id, series
      ORDER BY {day_order}) AS prev_units
  FROM ({history}) h)
SELECT fund_id, series, as_of, (units - prev_units) * nav AS implied_flow,
       (units_in - units_out) * nav AS reported_flow,
       (units - prev_units) * nav - (units_in - units_out) * nav AS gap
FROM w
