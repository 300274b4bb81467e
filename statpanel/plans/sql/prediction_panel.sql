-- Plausible yearbook values, one row per area and year, inner gaps on the line between known values.
WITH kept AS (
    SELECT * FROM yearbook_wide WHERE year BETWEEN 1950 AND 2025
), cells AS (
    UNPIVOT kept ON COLUMNS(* EXCLUDE (area_code, year)) INTO NAME indicator VALUE value
), known AS (
    SELECT area_code, year, indicator, avg(DISTINCT value) AS value FROM cells c
    WHERE CAST(value AS VARCHAR) NOT ILIKE '%nan%' AND CAST(value AS VARCHAR) NOT ILIKE '%inf%'
      AND NOT EXISTS (SELECT 1 FROM check_rules r WHERE r.column_name = c.indicator AND (c.value < r.lo OR c.value > r.hi))
    GROUP BY area_code, year, indicator
), spine AS (
    SELECT area_code, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM kept GROUP BY area_code
), grid AS (
    SELECT s.area_code, s.year, n.indicator FROM spine s, (SELECT DISTINCT indicator FROM known) n
), around AS (
    SELECT g.area_code, g.year, g.indicator, a.year AS y0, a.value AS v0, b.year AS y1, b.value AS v1
    FROM grid g
    ASOF LEFT JOIN known a ON g.area_code = a.area_code AND g.indicator = a.indicator AND g.year >= a.year
    ASOF LEFT JOIN known b ON g.area_code = b.area_code AND g.indicator = b.indicator AND g.year <= b.year
), drawn AS (
    SELECT area_code, year, indicator, y0 < year AND y1 > year AS between_known,
           CASE WHEN y0 = year THEN v0 ELSE v0 + (v1 - v0) * (year - y0) / (y1 - y0) END AS value
    FROM around
)
SELECT area_code, year,
       max(value) FILTER (indicator = 'population_total') AS population_total,
       max(value) FILTER (indicator = 'population_female_pct') AS population_female_pct,
       max(value) FILTER (indicator = 'age_0_14_pct') AS youth_population_pct,
       max(value) FILTER (indicator = 'age_15_64_pct') AS working_age_population_pct,
       max(value) FILTER (indicator = 'age_65_plus_pct') AS elderly_population_pct,
       max(value) FILTER (indicator = 'urban_population_pct') AS urban_population_pct,
       max(value) FILTER (indicator = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
       max(value) FILTER (indicator = 'literacy_rate') AS literacy_rate,
       max(value) FILTER (indicator = 'unemployment_rate') AS unemployment_rate,
       max(value) FILTER (indicator = 'electricity_access_pct') AS electricity_access_pct,
       max(value) FILTER (indicator = 'net_migration') AS net_migration,
       CAST(count(*) FILTER (between_known) AS INTEGER) AS filled
FROM drawn GROUP BY area_code, year
