-- uses: silver_rows
WITH lags AS (
    SELECT *, floor(epoch(extraction_timestamp))::BIGINT - floor(epoch(last_updated))::BIGINT AS seconds
    FROM silver_rows
)
SELECT resource, load_date, count(*) AS versions,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (load_date > extraction_timestamp::DATE) AS landed_late
FROM lags WHERE seconds IS NOT NULL
GROUP BY resource, load_date
