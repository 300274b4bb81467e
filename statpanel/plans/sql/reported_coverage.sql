-- Years that each catalogued paged series lists in its latest usable response, with and without a value.
WITH resp AS (
    SELECT DISTINCT r.response_id, r.dataset, r.area_code, r.code, r.fetched_at, r.body
    FROM api_responses r JOIN source_endpoints e ON e.dataset = r.dataset
    WHERE e.style = 'paged' AND r.status = 200 AND json_valid(r.body)
), arrays AS (
    SELECT *, CASE WHEN json_type(body, '$[1]') = 'ARRAY' THEN json_extract(body, '$[1]') END AS arr
    FROM resp WHERE json_type(body) = 'ARRAY'
), items AS (
    SELECT a.response_id, json_extract_string(a.arr, '$[' || i || '].date') AS d,
           TRY_CAST(json_extract_string(a.arr, '$[' || i || '].value') AS DOUBLE) AS v
    FROM arrays a, range(0, CAST(coalesce(json_array_length(a.arr), 0) AS BIGINT)) r(i)
), bad AS (
    SELECT response_id FROM items
    WHERE d IS NULL OR NOT regexp_full_match(d, '[0-9]+') OR TRY_CAST(d AS INTEGER) IS NULL
), head AS (
    SELECT dataset, area_code, code, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS rid
    FROM arrays WHERE response_id NOT IN (SELECT response_id FROM bad) GROUP BY dataset, area_code, code
)
SELECT h.dataset, h.area_code, h.code, c.name AS indicator,
       min(CAST(d AS INTEGER)) AS first_year, max(CAST(d AS INTEGER)) AS last_year,
       count(DISTINCT CAST(d AS INTEGER)) AS years_listed,
       count(DISTINCT CAST(d AS INTEGER)) FILTER (v IS NOT NULL) AS years_with_value
FROM head h JOIN items i ON i.response_id = h.rid
JOIN indicator_catalog c ON c.dataset = h.dataset AND c.code = h.code
GROUP BY h.dataset, h.area_code, h.code, c.name
