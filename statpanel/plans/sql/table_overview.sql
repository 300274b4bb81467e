-- Rows, columns and year span per area.
SELECT area_code, CAST(count(*) AS BIGINT) AS total_rows, CAST(13 AS INTEGER) AS total_columns,
       min(year) AS min_year, max(year) AS max_year
FROM yearbook_wide
GROUP BY area_code
