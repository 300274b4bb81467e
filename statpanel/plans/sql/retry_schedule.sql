-- Requests due for another attempt, with the back-off window.
WITH l AS (
SELECT dataset, area_code, code, arg_max(struct_pack(s := status, a := attempt, f := fetched_at), struct_pack(f := fetched_at, r := response_id)) AS x
FROM api_responses GROUP BY dataset, area_code, code
)
SELECT dataset, area_code, code, CAST(x.a + 1 AS INTEGER) AS next_attempt,
       least(pow(2.0, x.a), 60.0) AS min_delay_s, least(pow(2.0, x.a), 60.0) * 1.5 AS max_delay_s,
       CAST(x.f + to_microseconds(CAST(least(pow(2.0, x.a), 60.0) * 1000000 AS BIGINT)) AS TIMESTAMP) AS not_before
FROM l
WHERE (x.s IS NULL OR x.s IN (429, 500, 502, 503, 504)) AND x.a < 4
