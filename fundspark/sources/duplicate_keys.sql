-- Statement keys with two or more distinct rows, and their distinct NAVs.
SELECT fund_id, series, as_of, count(*) AS versions, list_sort(list_distinct(list(nav))) AS navs
FROM ({history}) h
GROUP BY fund_id, series, as_of
HAVING count(*) >= 2
