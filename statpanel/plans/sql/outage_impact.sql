-- Runs of failed responses per dataset, with the requests and deliveries they touched.
WITH resp AS (
    SELECT DISTINCT response_id, dataset, area_code, code, fetched_at, status,
           status IS NULL OR status IN (429, 500, 502, 503, 504) AS failed
    FROM api_responses
), placed AS (
    SELECT *, row_number() OVER w AS pos, lead(fetched_at) OVER w AS next_at, lead(failed) OVER w AS next_failed,
           lag(failed) OVER w AS was_failed
    FROM resp WINDOW w AS (PARTITION BY dataset ORDER BY fetched_at, response_id)
), runs AS (
    SELECT *, sum(CASE WHEN was_failed THEN 0 ELSE 1 END) OVER (PARTITION BY dataset ORDER BY pos) AS run
    FROM placed WHERE failed
), outages AS (
    SELECT dataset, run, arg_min(response_id, pos) AS first_response_id, min(fetched_at) AS started_at,
           arg_max(struct_pack(t := next_at), pos).t AS ended_at, count(*) AS n_failed, max(pos) AS last_pos,
           count(DISTINCT (area_code, code)) AS n_requests
    FROM runs GROUP BY dataset, run HAVING count(*) > 1
), mended AS (
    SELECT dataset, area_code, code, max(pos) AS pos FROM placed WHERE status = 200 GROUP BY dataset, area_code, code
), lost AS (
    SELECT o.dataset, o.run, count(DISTINCT (r.area_code, r.code)) AS n
    FROM outages o JOIN runs r ON r.dataset = o.dataset AND r.run = o.run
    LEFT JOIN mended m ON m.dataset = r.dataset AND m.area_code = r.area_code AND m.code = r.code AND m.pos > o.last_pos
    WHERE m.pos IS NULL GROUP BY o.dataset, o.run
), delivered AS (
    SELECT r.dataset, l.arrived_at FROM landing_log l JOIN resp r USING (response_id)
)
SELECT o.dataset, first_response_id, CAST(started_at AS TIMESTAMP) AS started_at, CAST(ended_at AS TIMESTAMP) AS ended_at,
       n_failed, n_requests, coalesce(l.n, 0) AS n_unrecovered,
       (SELECT count(*) FROM delivered d WHERE d.dataset = o.dataset AND d.arrived_at >= o.started_at
          AND (o.ended_at IS NULL OR d.arrived_at < o.ended_at)) AS n_deliveries
FROM outages o LEFT JOIN lost l ON l.dataset = o.dataset AND l.run = o.run
