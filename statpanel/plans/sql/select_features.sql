-- Recent yearbook rows with the prediction features, NaN as NULL.
SELECT area_code, year, CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END AS population_total, CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END AS age_0_14_pct, CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END AS age_15_64_pct,
       CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END AS urban_population_pct
FROM yearbook_wide
WHERE year >= 2015
