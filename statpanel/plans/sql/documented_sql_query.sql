-- Population and output per head from 2020 on.
SELECT area_code, year, CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END AS population_total, CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd
FROM yearbook_wide
WHERE year >= 2020
