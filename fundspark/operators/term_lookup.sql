-- Housing fund rows with each fund's term in years.
WITH t(fund_id, term) AS (VALUES (8316, 42), (8319, 3), (8807, 15), (9291, 3))
SELECT h.fund_id, h.series, h.as_of, CAST(t.term AS INTEGER) AS term
FROM ({history}) h JOIN t ON h.fund_id = t.fund_id
