-- uses: gold_patient_profile, gold_encounter_fact, gold_observation_fact, gold_condition_fact
SELECT p.* EXCLUDE (link),
       (SELECT count(*) FROM gold_encounter_fact f WHERE f.patient_id = link) AS total_encounters,
       (SELECT min(encounter_start) FROM gold_encounter_fact f WHERE f.patient_id = link) AS first_encounter_date,
       (SELECT max(encounter_start) FROM gold_encounter_fact f WHERE f.patient_id = link) AS latest_encounter_date,
       (SELECT count(*) FROM gold_observation_fact f WHERE f.patient_id = link) AS total_observations,
       coalesce(len(names), 0) AS active_conditions,
       list_sort([name FOR name IN names IF name IS NOT NULL]) AS condition_list
FROM (SELECT *, nullif(patient_id, '') AS link FROM gold_patient_profile) p
LEFT JOIN (
    SELECT patient_id, list(condition_name) AS names
    FROM gold_condition_fact WHERE clinical_status = 'active' GROUP BY ALL
) c ON c.patient_id = link
