-- uses: gold_encounter_fact, gold_condition_fact, gold_observation_fact
SELECT e.encounter_id, e.patient_id, e.encounter_class, count(observation_id) AS observations,
       count(DISTINCT obs_code) AS distinct_measures,
       count(*) FILTER (obs_datetime < encounter_start OR obs_datetime > encounter_end) AS outside_period,
       min(obs_datetime) AS first_observation_at,
       (SELECT count(*) FROM gold_condition_fact c WHERE c.encounter_id = e.encounter_id) AS conditions,
       coalesce((SELECT list_sort(list_distinct(list(condition_code))) FROM gold_condition_fact c
                 WHERE c.encounter_id = e.encounter_id), []) AS condition_codes
FROM gold_encounter_fact e LEFT JOIN gold_observation_fact o ON o.encounter_id = e.encounter_id
GROUP BY e.encounter_id, e.patient_id, e.encounter_class
