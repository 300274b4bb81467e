-- Completeness grade per area and column.
WITH c AS (
SELECT area_code, 'area_code' AS column_name, CAST(1 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(area_code) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'year' AS column_name, CAST(2 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(year) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'population_total' AS column_name, CAST(3 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'population_female_pct' AS column_name, CAST(4 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_0_14_pct' AS column_name, CAST(5 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_15_64_pct' AS column_name, CAST(6 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_65_plus_pct' AS column_name, CAST(7 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'urban_population_pct' AS column_name, CAST(8 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'gdp_per_capita_usd' AS column_name, CAST(9 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'literacy_rate' AS column_name, CAST(10 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'unemployment_rate' AS column_name, CAST(11 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'electricity_access_pct' AS column_name, CAST(12 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'net_migration' AS column_name, CAST(13 AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END) AS BIGINT) AS non_null_count
FROM yearbook_wide GROUP BY area_code
)
, p AS (SELECT area_code, column_name, CAST(non_null_count AS DOUBLE) / CAST(rows AS DOUBLE) * 100.0 AS non_null_pct FROM c)
SELECT area_code, column_name, non_null_pct,
       CASE WHEN non_null_pct > 80 THEN 'OK' WHEN non_null_pct > 50 THEN 'LOW' ELSE 'VERY LOW' END AS tier
FROM p
