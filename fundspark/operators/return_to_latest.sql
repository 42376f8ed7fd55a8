-- Return from every row of a series to the panel's latest day.
SELECT fund_id, series, as_of, ret FROM ({latest_returns_full}) r
