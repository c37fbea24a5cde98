-- uses: log_events
WITH failures AS (
    SELECT *, (SELECT min(log_ts) FROM log_events s
               WHERE s.status = 'SUCCESS' AND s.layer = e.layer AND s.resource = e.resource AND s.log_ts > e.log_ts)
                   AS recovered_at
    FROM (SELECT DISTINCT * FROM log_events WHERE status = 'ERROR') e
)
SELECT layer, resource, min(log_ts) AS started_at, max(log_ts) AS last_error_at, count(*) AS errors, recovered_at,
       (epoch_us(recovered_at) - epoch_us(min(log_ts))) / 60e6 AS recovery_minutes
FROM failures
GROUP BY layer, resource, recovered_at
