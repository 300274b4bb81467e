-- Core series aligned per area and year, catalog order.
WITH resp AS (
    SELECT DISTINCT r.response_id, r.dataset, r.area_code, r.code, r.status, r.fetched_at, r.body, e.style
    FROM api_responses r LEFT JOIN source_endpoints e ON e.dataset = r.dataset
), checked AS (
    SELECT *, CASE WHEN body IS NOT NULL AND NOT regexp_full_match(body, '\s*') AND json_valid(body) THEN body END AS j
    FROM resp
), shaped AS (
    SELECT *, json_type(j) AS top FROM checked
), paged_items AS (
    SELECT s.response_id, CAST(i AS INTEGER) AS pos,
           json_extract_string(s.arr, '$[' || i || '].date') AS d,
           TRY_CAST(json_extract_string(s.arr, '$[' || i || '].value') AS DOUBLE) AS v
    FROM (SELECT response_id, CASE WHEN json_type(j, '$[1]') = 'ARRAY' THEN json_extract(j, '$[1]') END AS arr
          FROM shaped WHERE style = 'paged' AND top = 'ARRAY') s,
         range(0, CAST(coalesce(json_array_length(s.arr), 0) AS BIGINT)) r(i)
), odata_items AS (
    SELECT s.response_id, CAST(i AS INTEGER) AS pos,
           json_extract_string(s.arr, '$[' || i || '].TimeDim') AS d,
           TRY_CAST(json_extract_string(s.arr, '$[' || i || '].NumericValue') AS DOUBLE) AS v
    FROM (SELECT response_id, CASE WHEN json_type(j, '$.value') = 'ARRAY' THEN json_extract(j, '$.value') END AS arr
          FROM shaped WHERE style = 'odata' AND top = 'OBJECT') s,
         range(0, CAST(coalesce(json_array_length(s.arr), 0) AS BIGINT)) r(i)
), keyed_items AS (
    SELECT response_id, k AS d, json_extract_string(obj, '$."' || k || '"') AS t
    FROM (SELECT response_id, obj, unnest(json_keys(obj)) AS k
          FROM (SELECT response_id, CASE WHEN json_type(j, '$.values') = 'OBJECT' THEN json_extract(j, '$.values') END AS obj
                FROM shaped WHERE style = 'keyed' AND top = 'OBJECT') WHERE obj IS NOT NULL)
), bad AS (
    SELECT response_id FROM paged_items
    WHERE d IS NULL OR NOT regexp_full_match(d, '[0-9]+') OR TRY_CAST(d AS INTEGER) IS NULL
    UNION
    SELECT response_id FROM odata_items
    WHERE v IS NOT NULL AND (d IS NULL OR NOT regexp_full_match(d, '-?[0-9]+') OR TRY_CAST(d AS INTEGER) IS NULL)
), graded AS (
    SELECT s.*,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status <> 200 THEN 'http_error'
                WHEN style IS NULL THEN 'unknown_dataset'
                WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN (style = 'paged' AND top <> 'ARRAY') OR (style IN ('odata', 'keyed') AND top <> 'OBJECT') THEN 'wrong_shape'
                WHEN response_id IN (SELECT response_id FROM bad) THEN 'bad_item'
                ELSE 'ok' END AS reason
    FROM shaped s
), points AS (
    SELECT response_id, pos, TRY_CAST(d AS INTEGER) AS year, v AS value FROM paged_items WHERE v IS NOT NULL
    UNION ALL
    SELECT response_id, pos, TRY_CAST(d AS INTEGER), v FROM odata_items WHERE v IS NOT NULL
    UNION ALL
    SELECT response_id, CAST(NULL AS INTEGER), TRY_CAST(d AS INTEGER), TRY_CAST(trim(t) AS DOUBLE) FROM keyed_items
    WHERE regexp_full_match(d, '[0-9]+') AND TRY_CAST(d AS INTEGER) IS NOT NULL
      AND regexp_full_match(t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
), usable AS (
    SELECT DISTINCT response_id, dataset, area_code, code, fetched_at, style FROM graded WHERE reason = 'ok'
), head AS (
    SELECT dataset, area_code, code, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS rid
    FROM usable GROUP BY dataset, area_code, code
), latest_points AS (
    SELECT u.dataset, u.area_code, u.code, u.style, u.fetched_at, p.response_id, p.pos, p.year, p.value
    FROM head h JOIN usable u ON u.response_id = h.rid AND u.dataset = h.dataset AND u.area_code = h.area_code AND u.code = h.code
    JOIN points p ON p.response_id = h.rid
), latest AS (
    SELECT dataset, area_code, code, year, avg(value) AS value, CAST(count(*) AS BIGINT) AS n_items,
           response_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at
    FROM latest_points GROUP BY dataset, area_code, code, year, response_id, fetched_at
), labelled AS (
    SELECT l.dataset, l.area_code, l.code, c.name AS indicator, c.position, l.year, l.value
    FROM latest l JOIN indicator_catalog c ON c.dataset = l.dataset AND c.code = l.code
)
SELECT area_code, year,
       max(value) FILTER (WHERE indicator = 'population_total') AS population_total,
       max(value) FILTER (WHERE indicator = 'population_female_pct') AS population_female_pct,
       max(value) FILTER (WHERE indicator = 'life_expectancy') AS life_expectancy,
       max(value) FILTER (WHERE indicator = 'fertility_rate') AS fertility_rate,
       max(value) FILTER (WHERE indicator = 'urban_population_pct') AS urban_population_pct,
       max(value) FILTER (WHERE indicator = 'rural_population_pct') AS rural_population_pct,
       max(value) FILTER (WHERE indicator = 'age_0_14_pct') AS age_0_14_pct,
       max(value) FILTER (WHERE indicator = 'age_15_64_pct') AS age_15_64_pct,
       max(value) FILTER (WHERE indicator = 'age_65_plus_pct') AS age_65_plus_pct,
       max(value) FILTER (WHERE indicator = 'gdp_per_capita_usd') AS gdp_per_capita_usd,
       max(value) FILTER (WHERE indicator = 'gdp_per_capita_ppp') AS gdp_per_capita_ppp,
       max(value) FILTER (WHERE indicator = 'poverty_headcount_low') AS poverty_headcount_low,
       max(value) FILTER (WHERE indicator = 'poverty_national') AS poverty_national,
       max(value) FILTER (WHERE indicator = 'unemployment_rate') AS unemployment_rate,
       max(value) FILTER (WHERE indicator = 'labor_force_participation') AS labor_force_participation,
       max(value) FILTER (WHERE indicator = 'basic_water_access') AS basic_water_access,
       max(value) FILTER (WHERE indicator = 'births_attended_skilled') AS births_attended_skilled,
       max(value) FILTER (WHERE indicator = 'child_mortality_under5') AS child_mortality_under5,
       max(value) FILTER (WHERE indicator = 'measles_immunization_pct') AS measles_immunization_pct,
       max(value) FILTER (WHERE indicator = 'health_expenditure_gdp_pct') AS health_expenditure_gdp_pct,
       max(value) FILTER (WHERE indicator = 'physicians_per_1000') AS physicians_per_1000,
       max(value) FILTER (WHERE indicator = 'hospital_beds_per_1000') AS hospital_beds_per_1000,
       max(value) FILTER (WHERE indicator = 'literacy_rate') AS literacy_rate,
       max(value) FILTER (WHERE indicator = 'primary_enrollment') AS primary_enrollment,
       max(value) FILTER (WHERE indicator = 'secondary_enrollment') AS secondary_enrollment,
       max(value) FILTER (WHERE indicator = 'tertiary_enrollment') AS tertiary_enrollment,
       max(value) FILTER (WHERE indicator = 'education_expenditure_gdp_pct') AS education_expenditure_gdp_pct,
       max(value) FILTER (WHERE indicator = 'renewable_energy_pct') AS renewable_energy_pct,
       max(value) FILTER (WHERE indicator = 'energy_use_per_capita') AS energy_use_per_capita,
       max(value) FILTER (WHERE indicator = 'co2_emissions_per_capita') AS co2_emissions_per_capita,
       max(value) FILTER (WHERE indicator = 'electricity_access_pct') AS electricity_access_pct,
       max(value) FILTER (WHERE indicator = 'net_migration') AS net_migration
FROM labelled WHERE dataset = 'core'
GROUP BY area_code, year
