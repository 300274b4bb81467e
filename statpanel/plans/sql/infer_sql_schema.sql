-- SQL type and nullability per yearbook column.
SELECT 'area_code' AS column_name, CAST(1 AS INTEGER) AS position, 'TEXT' AS sql_type, CASE WHEN count(*) FILTER (WHERE area_code IS NULL) = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'year' AS column_name, CAST(2 AS INTEGER) AS position, 'INTEGER' AS sql_type, CASE WHEN count(*) FILTER (WHERE year IS NULL) = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'population_total' AS column_name, CAST(3 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE population_total IS NULL OR CAST(population_total AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'population_female_pct' AS column_name, CAST(4 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE population_female_pct IS NULL OR CAST(population_female_pct AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'age_0_14_pct' AS column_name, CAST(5 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE age_0_14_pct IS NULL OR CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'age_15_64_pct' AS column_name, CAST(6 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE age_15_64_pct IS NULL OR CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'age_65_plus_pct' AS column_name, CAST(7 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE age_65_plus_pct IS NULL OR CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'urban_population_pct' AS column_name, CAST(8 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE urban_population_pct IS NULL OR CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'gdp_per_capita_usd' AS column_name, CAST(9 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE gdp_per_capita_usd IS NULL OR CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'literacy_rate' AS column_name, CAST(10 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE literacy_rate IS NULL OR CAST(literacy_rate AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'unemployment_rate' AS column_name, CAST(11 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE unemployment_rate IS NULL OR CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'electricity_access_pct' AS column_name, CAST(12 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE electricity_access_pct IS NULL OR CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
UNION ALL
SELECT 'net_migration' AS column_name, CAST(13 AS INTEGER) AS position, 'DECIMAL(12,4)' AS sql_type, CASE WHEN count(*) FILTER (WHERE net_migration IS NULL OR CAST(net_migration AS VARCHAR) ILIKE '%nan%') = 0 THEN 'NOT NULL' ELSE 'NULL' END AS nullable FROM yearbook_wide
