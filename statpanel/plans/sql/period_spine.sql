-- Area-by-year grid 1960 to 2024 joined with the survey.
WITH g AS (SELECT a.area_code, CAST(y.year AS INTEGER) AS year FROM areas a, range(1960, 2025) y(year))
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
       CASE WHEN CAST(s.head_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE s.head_female_pct END AS head_female_pct
FROM g FULL OUTER JOIN survey_wide s USING (area_code, year)
