-- Daily net flows of the housing series per manager.
SELECT as_of, manager_id, sum((units_in - units_out) * CAST(round_even(nav, 0) AS DOUBLE)) AS flow
FROM ({history}) h WHERE series = 'VIVIENDA' GROUP BY as_of, manager_id
