-- uses: gold_encounter_fact, gold_condition_fact, gold_observation_fact
WITH facts (kind_order, kind, event_id, patient_id, event_time, label) AS (
    SELECT 1, 'encounter', encounter_id, patient_id, encounter_start, encounter_type FROM gold_encounter_fact
    UNION ALL SELECT 2, 'condition', condition_id, patient_id, onset_datetime, condition_name FROM gold_condition_fact
    UNION ALL SELECT 3, 'observation', observation_id, patient_id, obs_datetime, obs_name FROM gold_observation_fact
)
SELECT * EXCLUDE (kind_order), row_number() OVER w AS event_number,
       (event_time::DATE - lag(event_time::DATE) OVER w)::INT AS days_since_previous
FROM facts
WHERE patient_id <> '' AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY event_time, kind_order, event_id)
