-- Yearbook rows with total output = population times output per head.
SELECT *, CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END * CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END AS total_gdp_usd
FROM yearbook_wide
