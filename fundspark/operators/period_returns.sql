-- Growth of each series' peso index from each report anchor to the report date.
SELECT fund_id, series, period, anchor, period_growth FROM ({period_index}) p
