-- uses: gold_observation_fact
SELECT patient_id, obs_code_system, obs_code, unit, row_number() OVER in_order AS readings, obs_datetime AS latest_at,
       numeric_value AS latest_value, lag(numeric_value) OVER in_order AS previous_value,
       avg(numeric_value) OVER (series ORDER BY obs_datetime RANGE INTERVAL 365 DAYS PRECEDING) AS year_mean
FROM gold_observation_fact
WHERE patient_id <> '' AND obs_code IS NOT NULL AND obs_datetime IS NOT NULL AND numeric_value IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, obs_code_system, obs_code, unit),
       in_order AS (series ORDER BY obs_datetime, observation_id)
QUALIFY lead(observation_id) OVER in_order IS NULL
