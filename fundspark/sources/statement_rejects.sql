-- Lines whose statement day does not parse, with the reason.
SELECT source_file, fund_id, series, as_of_text,
       CASE WHEN as_of_text IS NULL OR as_of_text = '' THEN 'null' ELSE 'invalid' END AS reason
FROM statement_rows
WHERE NOT coalesce(regexp_full_match(as_of_text, '[0-9]{8}')
                   AND try_strptime(as_of_text, '%Y%m%d') IS NOT NULL, FALSE)
