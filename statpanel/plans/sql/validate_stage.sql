-- Per area of the processed panel: size, span, repeated years, sparse columns.
WITH p AS (
SELECT area_code, year,
       CASE WHEN CAST(y.population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.population_total END AS population_total,
       CASE WHEN CAST(y.population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.population_female_pct END AS population_female_pct,
       CASE WHEN CAST(y.age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_0_14_pct END AS youth_population_pct,
       CASE WHEN CAST(y.age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_15_64_pct END AS working_age_population_pct,
       CASE WHEN CAST(y.age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_65_plus_pct END AS elderly_population_pct,
       CASE WHEN CAST(y.urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.urban_population_pct END AS urban_population_pct,
       CASE WHEN CAST(y.gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.gdp_per_capita_usd END AS gdp_per_capita_usd,
       CASE WHEN CAST(y.literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.literacy_rate END AS literacy_rate,
       CASE WHEN CAST(y.unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.unemployment_rate END AS unemployment_rate,
       CASE WHEN CAST(y.electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.electricity_access_pct END AS electricity_access_pct,
       CASE WHEN CAST(y.net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.net_migration END AS net_migration,
       CASE WHEN CAST(s.total_population AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.total_population END AS total_population,
       CASE WHEN CAST(s.household_count AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.household_count END AS household_count,
       CASE WHEN CAST(s.avg_household_size AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.avg_household_size END AS avg_household_size,
       CASE WHEN CAST(s.household_expenditure_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.household_expenditure_usd END AS household_expenditure_usd,
       CASE WHEN CAST(s.food_share_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.food_share_pct END AS food_share_pct,
       CASE WHEN CAST(s.electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.electricity_access_pct END AS electricity_access_pct_survey,
       CASE WHEN CAST(s.piped_water_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.piped_water_pct END AS piped_water_pct,
       CASE WHEN CAST(s.literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.literacy_rate END AS literacy_rate_survey,
       CASE WHEN CAST(s.poverty_national AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.poverty_national END AS poverty_national,
       CASE WHEN CAST(s.head_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.head_female_pct END AS head_female_pct
FROM yearbook_wide y FULL OUTER JOIN survey_wide s USING (area_code, year)
), d AS (
SELECT area_code, max(n) AS n FROM (SELECT area_code, year, count(*) AS n FROM p GROUP BY area_code, year) GROUP BY area_code
)
SELECT p.area_code, CAST(count(*) AS BIGINT) AS rows, CAST(23 AS INTEGER) AS columns, min(p.year) AS min_year, max(p.year) AS max_year,
       CAST(CASE WHEN max(d.n) > 1 THEN 1 ELSE 0 END AS INTEGER) AS issues,
       CAST(CASE WHEN count(p.area_code) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.year) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.population_total) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.population_female_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.youth_population_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.working_age_population_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.elderly_population_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.urban_population_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.gdp_per_capita_usd) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.literacy_rate) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.unemployment_rate) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.electricity_access_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.net_migration) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.total_population) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.household_count) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.avg_household_size) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.household_expenditure_usd) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.food_share_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.electricity_access_pct_survey) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.piped_water_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.literacy_rate_survey) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.poverty_national) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END + CASE WHEN count(p.head_female_pct) * 100.0 < 50.0 * count(*) THEN 1 ELSE 0 END AS INTEGER) AS warnings
FROM p JOIN d ON d.area_code = p.area_code
GROUP BY p.area_code
