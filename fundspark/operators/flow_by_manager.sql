-- Net flow by day and manager, the NAV rounded half-even to whole units.
SELECT as_of, manager_id, sum((units_in - units_out) * CAST(round_even(nav, 0) AS DOUBLE)) AS flow
FROM ({history}) h GROUP BY as_of, manager_id
