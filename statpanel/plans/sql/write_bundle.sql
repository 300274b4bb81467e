-- Rows read back from the three bundle datasets: the panel, one dictionary row per column, one statistics row per numeric column.
SELECT 'data' AS dataset_name, CAST(count(*) AS BIGINT) AS rows FROM yearbook_wide
UNION ALL
SELECT 'dictionary', CAST(count(*) AS BIGINT) FROM information_schema.columns WHERE table_name = 'yearbook_wide'
UNION ALL
SELECT 'statistics', CAST(count(*) AS BIGINT) FROM information_schema.columns
WHERE table_name = 'yearbook_wide' AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE', 'FLOAT', 'SMALLINT')
