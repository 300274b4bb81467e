-- Deliveries, failures and delay in seconds per dataset and UTC hour of arrival.
SELECT r.dataset, date_trunc('hour', CAST(l.arrived_at AS TIMESTAMP)) AS hour, count(*) AS n_deliveries,
       CAST(count_if(r.status IS NULL OR r.status IN (429, 500, 502, 503, 504)) AS BIGINT) AS n_failed,
       avg(epoch_us(l.arrived_at) - epoch_us(r.fetched_at)) / 1e6 AS mean_delay_s,
       max(epoch_us(l.arrived_at) - epoch_us(r.fetched_at)) / 1e6 AS max_delay_s
FROM landing_log l
JOIN (SELECT DISTINCT response_id, dataset, status, fetched_at FROM api_responses) r USING (response_id)
GROUP BY r.dataset, date_trunc('hour', CAST(l.arrived_at AS TIMESTAMP))
