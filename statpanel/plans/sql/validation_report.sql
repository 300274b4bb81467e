-- Size, year span and finding counts per area.
WITH l AS (
SELECT area_code, year, 'population_total' AS indicator, CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'population_female_pct' AS indicator, CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'age_0_14_pct' AS indicator, CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'age_15_64_pct' AS indicator, CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'age_65_plus_pct' AS indicator, CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'urban_population_pct' AS indicator, CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'gdp_per_capita_usd' AS indicator, CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'literacy_rate' AS indicator, CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'unemployment_rate' AS indicator, CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'electricity_access_pct' AS indicator, CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END AS value FROM yearbook_wide
UNION ALL
SELECT area_code, year, 'net_migration' AS indicator, CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END AS value FROM yearbook_wide
), r AS (
SELECT rule, column_name, CASE WHEN CAST(lo AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE lo END AS lo, CASE WHEN CAST(hi AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE hi END AS hi, severity FROM check_rules
), a AS (SELECT DISTINCT area_code FROM yearbook_wide)
, b AS (
SELECT l.area_code, r.rule, r.column_name, r.severity,
       CAST(count(*) FILTER (WHERE l.value < r.lo OR l.value > r.hi) AS BIGINT) AS n_bad
FROM l JOIN r ON l.indicator = r.column_name
GROUP BY l.area_code, r.rule, r.column_name, r.severity
)
, s AS (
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
), o AS (
SELECT area_code, CAST(count(*) AS BIGINT) AS total_rows, min(year) AS min_year, max(year) AS max_year FROM yearbook_wide GROUP BY area_code
), d AS (
SELECT area_code, CAST(max(n) > 1 AS INTEGER) AS dup FROM (SELECT area_code, year, count(*) AS n FROM yearbook_wide GROUP BY area_code, year) GROUP BY area_code
), f AS (
SELECT area_code, 'issue' AS severity FROM d WHERE dup = 1
UNION ALL SELECT area_code, 'warning' FROM o WHERE min_year < 1950
UNION ALL SELECT area_code, 'warning' FROM o WHERE max_year > 2025
UNION ALL SELECT area_code, 'warning' FROM s WHERE n_bad * 100.0 > 50.0 * rows
UNION ALL SELECT area_code, severity FROM b WHERE n_bad > 0
)
SELECT o.area_code, o.total_rows, CAST(13 AS INTEGER) AS total_columns, o.min_year, o.max_year,
       CAST((SELECT count(*) FROM f WHERE f.area_code = o.area_code AND f.severity = 'issue') AS BIGINT) AS issues,
       CAST((SELECT count(*) FROM f WHERE f.area_code = o.area_code AND f.severity = 'warning') AS BIGINT) AS warnings
FROM o
