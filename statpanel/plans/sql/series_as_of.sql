-- What was known of each requested series at every month's end.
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
), series AS (
    SELECT response_id, year, avg(value) AS value FROM points GROUP BY response_id, year
), facts AS (
    SELECT response_id, count(*) AS n_points, max(year) AS last_year, arg_max(value, year) AS last_value
    FROM series GROUP BY response_id
), arrived AS (
    SELECT l.response_id, date_trunc('month', CAST(min(l.arrived_at) AS TIMESTAMP)) AS month
    FROM landing_log l JOIN (SELECT DISTINCT response_id FROM api_responses) USING (response_id) GROUP BY l.response_id
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM arrived
), shown AS (
    SELECT u.dataset, u.area_code, u.code, m.month,
           arg_max(u.response_id, struct_pack(f := u.fetched_at, r := u.response_id)) AS response_id,
           max(u.fetched_at) AS fetched_at
    FROM usable u JOIN arrived a USING (response_id) JOIN months m ON a.month <= m.month
    GROUP BY u.dataset, u.area_code, u.code, m.month
)
SELECT dataset, area_code, code, CAST(month AS DATE) AS month, s.response_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
       coalesce(n_points, 0) AS n_points, last_year, last_value
FROM shown s LEFT JOIN facts f ON f.response_id = s.response_id
