-- The first thousand yearbook rows in key order.
SELECT * FROM (
SELECT CAST(row_number() OVER (ORDER BY area_code ASC NULLS LAST, year ASC NULLS LAST, CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END ASC NULLS LAST, CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END ASC NULLS LAST, CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END ASC NULLS LAST, CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END ASC NULLS LAST, CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END ASC NULLS LAST, CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END ASC NULLS LAST, CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END ASC NULLS LAST, CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END ASC NULLS LAST, CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END ASC NULLS LAST, CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END ASC NULLS LAST, CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END ASC NULLS LAST) AS BIGINT) AS position, area_code, year,
       CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END AS population_total,
       CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END AS population_female_pct,
       CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END AS age_0_14_pct,
       CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END AS age_15_64_pct,
       CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END AS age_65_plus_pct,
       CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END AS urban_population_pct,
       CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd,
       CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END AS literacy_rate,
       CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END AS unemployment_rate,
       CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END AS electricity_access_pct,
       CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END AS net_migration
FROM yearbook_wide
) WHERE position <= 1000
