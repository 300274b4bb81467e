-- Yearbook rows with both output per head and literacy present.
SELECT *
FROM yearbook_wide
WHERE gdp_per_capita_usd IS NOT NULL AND NOT CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%'
  AND literacy_rate IS NOT NULL AND NOT CAST(literacy_rate AS VARCHAR) ILIKE '%nan%'
