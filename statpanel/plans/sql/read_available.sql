-- Size of each existing requested source.
SELECT 'yearbook_wide' AS source, CAST(1 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows, CAST(13 AS INTEGER) AS columns FROM yearbook_wide
UNION ALL
SELECT 'survey_wide', CAST(2 AS INTEGER), CAST(count(*) AS BIGINT), CAST(12 AS INTEGER) FROM survey_wide
