-- Survey then yearbook, full outer on area and year.
SELECT area_code, year,
       CASE WHEN CAST(s.total_population AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.total_population END AS total_population,
       CASE WHEN CAST(s.household_count AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.household_count END AS household_count,
       CASE WHEN CAST(s.avg_household_size AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.avg_household_size END AS avg_household_size,
       CASE WHEN CAST(s.household_expenditure_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.household_expenditure_usd END AS household_expenditure_usd,
       CASE WHEN CAST(s.food_share_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.food_share_pct END AS food_share_pct,
       CASE WHEN CAST(s.electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.electricity_access_pct END AS electricity_access_pct,
       CASE WHEN CAST(s.piped_water_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.piped_water_pct END AS piped_water_pct,
       CASE WHEN CAST(s.literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.literacy_rate END AS literacy_rate,
       CASE WHEN CAST(s.poverty_national AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.poverty_national END AS poverty_national,
       CASE WHEN CAST(s.head_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.head_female_pct END AS head_female_pct,
       CASE WHEN CAST(y.population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.population_total END AS population_total,
       CASE WHEN CAST(y.population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.population_female_pct END AS population_female_pct,
       CASE WHEN CAST(y.age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_0_14_pct END AS age_0_14_pct,
       CASE WHEN CAST(y.age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_15_64_pct END AS age_15_64_pct,
       CASE WHEN CAST(y.age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.age_65_plus_pct END AS age_65_plus_pct,
       CASE WHEN CAST(y.urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.urban_population_pct END AS urban_population_pct,
       CASE WHEN CAST(y.gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.gdp_per_capita_usd END AS gdp_per_capita_usd,
       CASE WHEN CAST(y.literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.literacy_rate END AS literacy_rate_yearbook,
       CASE WHEN CAST(y.unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.unemployment_rate END AS unemployment_rate,
       CASE WHEN CAST(y.electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.electricity_access_pct END AS electricity_access_pct_yearbook,
       CASE WHEN CAST(y.net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE y.net_migration END AS net_migration
FROM survey_wide s FULL OUTER JOIN yearbook_wide y USING (area_code, year)
