-- uses: log_events
WITH flagged AS (
    SELECT *, log_ts > lag(log_ts) OVER (PARTITION BY layer ORDER BY log_ts) + INTERVAL 10 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM log_events WHERE status = 'ERROR')
)
SELECT layer, min(log_ts) AS first_error_at, max(log_ts) AS last_error_at, count(*) AS errors,
       list_sort(list(DISTINCT resource)) AS resources
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY layer ORDER BY log_ts) AS incident FROM flagged)
GROUP BY layer, incident
