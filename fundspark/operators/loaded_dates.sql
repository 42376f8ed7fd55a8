-- Distinct statement days present.
SELECT DISTINCT as_of FROM ({clean}) c WHERE as_of IS NOT NULL
