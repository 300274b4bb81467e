-- Columns more than half missing per area.
WITH s AS (
SELECT area_code, 'population_total' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'population_female_pct' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_0_14_pct' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_15_64_pct' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_65_plus_pct' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'urban_population_pct' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'gdp_per_capita_usd' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'literacy_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'unemployment_rate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'electricity_access_pct' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'net_migration' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END) AS BIGINT) AS n_bad FROM yearbook_wide GROUP BY area_code
)
SELECT area_code, column_name, 'warning' AS severity,
       CAST(n_bad AS DOUBLE) / CAST(rows AS DOUBLE) * 100.0 AS null_pct, n_bad
FROM s
WHERE n_bad * 100.0 > 50.0 * rows
