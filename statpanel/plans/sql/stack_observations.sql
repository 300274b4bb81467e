-- Every present value cell of both wide tables, tagged.
SELECT * FROM (
SELECT 'yearbook' AS source, area_code, year, 'population_total' AS indicator, CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'population_female_pct' AS indicator, CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'age_0_14_pct' AS indicator, CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'age_15_64_pct' AS indicator, CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'age_65_plus_pct' AS indicator, CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'urban_population_pct' AS indicator, CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'gdp_per_capita_usd' AS indicator, CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'literacy_rate' AS indicator, CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'unemployment_rate' AS indicator, CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'electricity_access_pct' AS indicator, CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END AS value FROM yearbook_wide
UNION ALL
SELECT 'yearbook' AS source, area_code, year, 'net_migration' AS indicator, CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END AS value FROM yearbook_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'total_population' AS indicator, CASE WHEN CAST(total_population AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE total_population END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'household_count' AS indicator, CASE WHEN CAST(household_count AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE household_count END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'avg_household_size' AS indicator, CASE WHEN CAST(avg_household_size AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE avg_household_size END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'household_expenditure_usd' AS indicator, CASE WHEN CAST(household_expenditure_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE household_expenditure_usd END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'food_share_pct' AS indicator, CASE WHEN CAST(food_share_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE food_share_pct END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'electricity_access_pct' AS indicator, CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'piped_water_pct' AS indicator, CASE WHEN CAST(piped_water_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE piped_water_pct END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'literacy_rate' AS indicator, CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'poverty_national' AS indicator, CASE WHEN CAST(poverty_national AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE poverty_national END AS value FROM survey_wide
UNION ALL
SELECT 'survey' AS source, area_code, year, 'head_female_pct' AS indicator, CASE WHEN CAST(head_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE head_female_pct END AS value FROM survey_wide
) WHERE value IS NOT NULL
