-- Broken range rules per area.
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
SELECT area_code, rule, column_name, severity, n_bad FROM b WHERE n_bad > 0
