-- Findings per area on the all-years panel: repeated years, year bounds, sparse columns, broken rules.
WITH p AS (
SELECT area_code, year,
       CASE WHEN CAST(y.population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.population_total END AS total_population,
       CASE WHEN CAST(y.population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.population_female_pct END AS female_population_pct,
       CASE WHEN CAST(y.age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_0_14_pct END AS youth_population_pct,
       CASE WHEN CAST(y.age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_15_64_pct END AS working_age_population_pct,
       CASE WHEN CAST(y.age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_65_plus_pct END AS elderly_population_pct,
       CASE WHEN CAST(y.urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.urban_population_pct END AS urban_population_pct,
       CASE WHEN CAST(y.gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.gdp_per_capita_usd END AS gdp_per_capita_usd,
       CASE WHEN CAST(y.literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.literacy_rate END AS literacy_rate,
       CASE WHEN CAST(y.unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.unemployment_rate END AS unemployment_rate,
       CASE WHEN CAST(y.electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.electricity_access_pct END AS electricity_access_pct,
       CASE WHEN CAST(y.net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.net_migration END AS net_migration,
       CASE WHEN CAST(s.household_count AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.household_count END AS household_count,
       CASE WHEN CAST(s.avg_household_size AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.avg_household_size END AS avg_household_size,
       CASE WHEN CAST(s.household_expenditure_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.household_expenditure_usd END AS household_expenditure_usd,
       CASE WHEN CAST(s.food_share_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.food_share_pct END AS food_share_pct,
       CASE WHEN CAST(s.electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.electricity_access_pct END AS electricity_access_pct_survey,
       CASE WHEN CAST(s.piped_water_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.piped_water_pct END AS piped_water_pct,
       CASE WHEN CAST(s.literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.literacy_rate END AS literacy_rate_survey,
       CASE WHEN CAST(s.poverty_national AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.poverty_national END AS poverty_national,
       CASE WHEN CAST(s.head_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.head_female_pct END AS head_female_pct,
       CASE WHEN CAST(y.population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.population_total END * CASE WHEN CAST(y.gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.gdp_per_capita_usd END AS total_gdp_usd
FROM yearbook_wide y FULL OUTER JOIN survey_wide s USING (area_code, year)
), l AS (
SELECT area_code, 'total_population' AS column_name, total_population AS value FROM p
UNION ALL
SELECT area_code, 'female_population_pct' AS column_name, female_population_pct AS value FROM p
UNION ALL
SELECT area_code, 'youth_population_pct' AS column_name, youth_population_pct AS value FROM p
UNION ALL
SELECT area_code, 'working_age_population_pct' AS column_name, working_age_population_pct AS value FROM p
UNION ALL
SELECT area_code, 'elderly_population_pct' AS column_name, elderly_population_pct AS value FROM p
UNION ALL
SELECT area_code, 'urban_population_pct' AS column_name, urban_population_pct AS value FROM p
UNION ALL
SELECT area_code, 'gdp_per_capita_usd' AS column_name, gdp_per_capita_usd AS value FROM p
UNION ALL
SELECT area_code, 'literacy_rate' AS column_name, literacy_rate AS value FROM p
UNION ALL
SELECT area_code, 'unemployment_rate' AS column_name, unemployment_rate AS value FROM p
UNION ALL
SELECT area_code, 'electricity_access_pct' AS column_name, electricity_access_pct AS value FROM p
UNION ALL
SELECT area_code, 'net_migration' AS column_name, net_migration AS value FROM p
UNION ALL
SELECT area_code, 'household_count' AS column_name, household_count AS value FROM p
UNION ALL
SELECT area_code, 'avg_household_size' AS column_name, avg_household_size AS value FROM p
UNION ALL
SELECT area_code, 'household_expenditure_usd' AS column_name, household_expenditure_usd AS value FROM p
UNION ALL
SELECT area_code, 'food_share_pct' AS column_name, food_share_pct AS value FROM p
UNION ALL
SELECT area_code, 'electricity_access_pct_survey' AS column_name, electricity_access_pct_survey AS value FROM p
UNION ALL
SELECT area_code, 'piped_water_pct' AS column_name, piped_water_pct AS value FROM p
UNION ALL
SELECT area_code, 'literacy_rate_survey' AS column_name, literacy_rate_survey AS value FROM p
UNION ALL
SELECT area_code, 'poverty_national' AS column_name, poverty_national AS value FROM p
UNION ALL
SELECT area_code, 'head_female_pct' AS column_name, head_female_pct AS value FROM p
UNION ALL
SELECT area_code, 'total_gdp_usd' AS column_name, total_gdp_usd AS value FROM p
), r AS (
SELECT rule, column_name, CASE WHEN CAST(lo AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE lo END AS lo,
       CASE WHEN CAST(hi AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE hi END AS hi, severity
FROM check_rules
), y AS (
SELECT area_code, min(year) AS lo, max(year) AS hi FROM p GROUP BY area_code
), d AS (
SELECT area_code, count(*) AS n FROM (SELECT area_code, year FROM p GROUP BY area_code, year HAVING count(*) > 1) GROUP BY area_code
), s AS (
SELECT area_code, column_name, count(*) AS rows, count(*) - count(value) AS nulls FROM l GROUP BY area_code, column_name
), b AS (
SELECT l.area_code, r.rule, r.severity, r.column_name, count(*) FILTER (WHERE l.value < r.lo OR l.value > r.hi) AS n
FROM l JOIN r ON r.column_name = l.column_name GROUP BY l.area_code, r.rule, r.severity, r.column_name
)
SELECT area_code, 'duplicate_keys' AS rule, 'issue' AS severity, 'year' AS column_name, CAST(n AS BIGINT) AS n_bad FROM d
UNION ALL SELECT area_code, 'year_low', 'warning', 'year', CAST(1 AS BIGINT) FROM y WHERE lo < 1950
UNION ALL SELECT area_code, 'year_high', 'warning', 'year', CAST(1 AS BIGINT) FROM y WHERE hi > 2025
UNION ALL SELECT area_code, 'sparse_column', 'warning', column_name, CAST(nulls AS BIGINT) FROM s WHERE nulls * 100.0 > 50.0 * rows
UNION ALL SELECT area_code, rule, severity, column_name, CAST(n AS BIGINT) FROM b WHERE n > 0
