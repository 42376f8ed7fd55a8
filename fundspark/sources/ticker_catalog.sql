-- One row per named series of the ticker catalog documents.
SELECT k AS name,
       json_extract_string(body, '$."' || k || '".TICKER') AS ticker,
       json_extract_string(body, '$."' || k || '".NOMBRE') AS description,
       json_extract_string(body, '$."' || k || '".CODIGO') AS statement_code
FROM ticker_docs, unnest(json_keys(body)) AS t(k)
