WITH shown AS (
  SELECT request_id, min(shown_at) AS shown_at FROM verdict_log GROUP BY request_id
)
SELECT r.request_id, r.submitted_at, r.received_at, s.shown_at,
       (epoch_us(s.shown_at) - epoch_us(r.submitted_at)) / 1000000.0 AS wait_seconds
FROM (SELECT DISTINCT request_id, submitted_at, received_at FROM delay_requests) r
LEFT JOIN shown s USING (request_id)
