-- The yearbook with five columns renamed in place.
SELECT area_code, year,
       population_total AS total_population,
       population_female_pct AS female_population_pct,
       age_0_14_pct AS youth_population_pct,
       age_15_64_pct AS working_age_population_pct,
       age_65_plus_pct AS elderly_population_pct,
       urban_population_pct AS urban_population_pct,
       gdp_per_capita_usd AS gdp_per_capita_usd,
       literacy_rate AS literacy_rate,
       unemployment_rate AS unemployment_rate,
       electricity_access_pct AS electricity_access_pct,
       net_migration AS net_migration
FROM yearbook_wide
