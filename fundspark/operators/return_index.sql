-- Daily peso growth and running return index of every panel row.
SELECT fund_id, series, as_of, growth_clp, "index" FROM ({panel_full}) p
