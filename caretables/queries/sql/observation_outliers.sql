-- uses: gold_observation_fact
SELECT observation_id, patient_id, obs_code, unit, numeric_value, q1, q3, if(numeric_value < q1, 'low', 'high') AS side
FROM (SELECT *, count(*) OVER measure AS readings, quantile_disc(numeric_value, 0.25) OVER measure AS q1,
             quantile_disc(numeric_value, 0.75) OVER measure AS q3
      FROM gold_observation_fact WHERE obs_code IS NOT NULL AND numeric_value IS NOT NULL
      WINDOW measure AS (PARTITION BY obs_code_system, obs_code, unit))
WHERE readings >= 20 AND numeric_value NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
