-- Type, counts, shares and description per yearbook column.
WITH c AS (
SELECT 'area_code' AS column_name, CAST(1 AS INTEGER) AS position, 'string' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(area_code) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'year' AS column_name, CAST(2 AS INTEGER) AS position, 'int' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(year) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'population_total' AS column_name, CAST(3 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'population_female_pct' AS column_name, CAST(4 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'age_0_14_pct' AS column_name, CAST(5 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'age_15_64_pct' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'age_65_plus_pct' AS column_name, CAST(7 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'urban_population_pct' AS column_name, CAST(8 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'gdp_per_capita_usd' AS column_name, CAST(9 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'literacy_rate' AS column_name, CAST(10 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'unemployment_rate' AS column_name, CAST(11 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'electricity_access_pct' AS column_name, CAST(12 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END) AS BIGINT) AS non_null_count FROM yearbook_wide
UNION ALL
SELECT 'net_migration' AS column_name, CAST(13 AS INTEGER) AS position, 'double' AS dtype, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END) AS BIGINT) AS non_null_count FROM yearbook_wide
)
SELECT c.column_name, c.position, c.dtype, c.non_null_count,
       CASE WHEN c.rows = 0 THEN 0.0 ELSE round_even((1.0 - CAST(c.non_null_count AS DOUBLE) / CAST(c.rows AS DOUBLE)) * 100.0 * 100.0, 0) / 100.0 END AS null_pct,
       round_even(CAST(c.non_null_count AS DOUBLE) / CAST(c.rows AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 AS non_null_pct,
       coalesce(n.description, '') AS description
FROM c LEFT JOIN column_notes n ON n.column_name = c.column_name
