-- uses: gold_observation_fact, gold_encounter_fact
SELECT observation_id, o.patient_id, obs_datetime, e.encounter_id AS matched_encounter_id,
       e.encounter_class AS matched_class
FROM gold_observation_fact o
LEFT JOIN gold_encounter_fact e ON e.patient_id = o.patient_id AND obs_datetime BETWEEN encounter_start
    AND encounter_end
WHERE o.patient_id <> '' AND obs_datetime IS NOT NULL
  AND (coalesce(o.encounter_id, '') = '' OR o.encounter_id NOT IN (SELECT encounter_id FROM gold_encounter_fact))
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY encounter_start DESC, e.encounter_id) = 1
