-- Description per column of the two wide tables.
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position, coalesce(n.description, '') AS description
FROM information_schema.columns c LEFT JOIN column_notes n ON n.column_name = c.column_name
WHERE c.table_name IN ('yearbook_wide', 'survey_wide')
