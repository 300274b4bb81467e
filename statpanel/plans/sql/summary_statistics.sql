-- Count, mean, std, min, quartiles and max per area and numeric column.
SELECT area_code, 'year' AS column_name, CAST(count(CAST(year AS DOUBLE)) AS BIGINT) AS count,
       round_even((avg(CAST(year AS DOUBLE))) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CAST(year AS DOUBLE))) * 10000.0, 0) / 10000.0 AS std, round_even((min(CAST(year AS DOUBLE))) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CAST(year AS DOUBLE), 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CAST(year AS DOUBLE), 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CAST(year AS DOUBLE), 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CAST(year AS DOUBLE))) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'population_total' AS column_name, CAST(count(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(population_total AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_total END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'population_female_pct' AS column_name, CAST(count(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(population_female_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE population_female_pct END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_0_14_pct' AS column_name, CAST(count(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(age_0_14_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_0_14_pct END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_15_64_pct' AS column_name, CAST(count(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(age_15_64_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_15_64_pct END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'age_65_plus_pct' AS column_name, CAST(count(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(age_65_plus_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE age_65_plus_pct END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'urban_population_pct' AS column_name, CAST(count(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(urban_population_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE urban_population_pct END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'gdp_per_capita_usd' AS column_name, CAST(count(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(gdp_per_capita_usd AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp_per_capita_usd END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'literacy_rate' AS column_name, CAST(count(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(literacy_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE literacy_rate END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'unemployment_rate' AS column_name, CAST(count(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(unemployment_rate AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment_rate END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'electricity_access_pct' AS column_name, CAST(count(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(electricity_access_pct AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE electricity_access_pct END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
UNION ALL
SELECT area_code, 'net_migration' AS column_name, CAST(count(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END) AS BIGINT) AS count,
       round_even((avg(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END)) * 10000.0, 0) / 10000.0 AS mean, round_even((stddev_samp(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END)) * 10000.0, 0) / 10000.0 AS std, round_even((min(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END)) * 10000.0, 0) / 10000.0 AS min,
       round_even((quantile_cont(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END, 0.25)) * 10000.0, 0) / 10000.0 AS p25, round_even((quantile_cont(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END, 0.5)) * 10000.0, 0) / 10000.0 AS p50,
       round_even((quantile_cont(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END, 0.75)) * 10000.0, 0) / 10000.0 AS p75, round_even((max(CASE WHEN CAST(net_migration AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE net_migration END)) * 10000.0, 0) / 10000.0 AS max
FROM yearbook_wide GROUP BY area_code
