-- Year-bound warnings per area.
WITH b AS (SELECT area_code, min(year) AS lo, max(year) AS hi FROM yearbook_wide GROUP BY area_code)
SELECT area_code, 'year_low' AS rule, 'warning' AS severity, lo AS observed FROM b WHERE lo < 1950
UNION ALL
SELECT area_code, 'year_high', 'warning', hi FROM b WHERE hi > 2025
