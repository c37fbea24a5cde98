-- uses: log_events, screened_records
SELECT *, NULL::DATE AS load_date FROM log_events
UNION ALL
SELECT load_day + INTERVAL 6 HOUR, resource, 'raw', count(*), 'SUCCESS', 'pages=' || count(DISTINCT api_url_or_params),
       load_day
FROM screened_records
WHERE load_day IS NOT NULL
GROUP BY resource, load_day
