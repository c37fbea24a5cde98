-- uses: log_events
WITH days AS (
    SELECT log_ts::DATE AS log_date, layer, resource, count(*) AS events, count(*) FILTER (status = 'ERROR') AS errors,
           count(*) FILTER (status = 'WARNING') AS warnings,
           avg(records_count) FILTER (status = 'SUCCESS') AS avg_records
    FROM (SELECT DISTINCT * FROM log_events)
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT avg(avg_records) FROM days b
               WHERE b.layer = d.layer AND b.resource = d.resource AND d.log_date - b.log_date BETWEEN 1 AND 7)
                   AS baseline
    FROM days d
)
SELECT *, coalesce(avg_records > 2 * baseline OR avg_records < baseline / 2, false) AS volume_alert FROM compared
