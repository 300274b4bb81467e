-- One issue when any area and year key repeats.
WITH k AS (SELECT area_code, year, count(*) AS n FROM yearbook_wide GROUP BY area_code, year HAVING count(*) > 1)
SELECT 'duplicate_keys' AS rule, 'issue' AS severity, CAST(count(*) AS BIGINT) AS n_bad, CAST(sum(n) AS BIGINT) AS n_rows
FROM k
HAVING count(*) > 0
