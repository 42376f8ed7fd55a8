-- Landed files flagged usable when named ffmm*.txt and at least 1,000 bytes long.
WITH f AS (
  SELECT file_id, path, length,
         coalesce(regexp_full_match(regexp_extract(path, '[^/]*$'), 'ffmm.*\.txt'), FALSE) AS name_ok,
         coalesce(length >= 1000, FALSE) AS size_ok
  FROM landed_files)
SELECT file_id, path, length, name_ok AND size_ok AS usable,
       CASE WHEN NOT name_ok THEN 'name' WHEN NOT size_ok THEN 'small' ELSE 'ok' END AS reason
FROM f
