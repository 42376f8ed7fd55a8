-- Statement panel in pesos: matched, carried or default rate, daily peso growth, running index.
SELECT fund_id, series, as_of, currency, fx, fx_source, nav_clp, factor, growth_clp, "index"
FROM ({panel_full}) p
