-- uses: flat_records
SELECT time_bucket(INTERVAL 6 HOUR, last_updated) AS window_start, code_value, value_unit,
       count(*) FILTER (NOT late) AS on_time_records, count(*) FILTER (late) AS late_records,
       avg(value_quantity) FILTER (NOT late) AS avg_value, max(value_quantity) FILTER (NOT late) AS max_value
FROM (SELECT *, load_date - last_updated::DATE > 2 AS late FROM flat_records)
WHERE resource = 'Observation' AND last_updated IS NOT NULL
GROUP BY ALL
