SELECT 'Patient' AS resource, * FROM raw_patient
UNION ALL SELECT 'Encounter', * FROM raw_encounter
UNION ALL SELECT 'Observation', * FROM raw_observation
UNION ALL SELECT 'Condition', * FROM raw_condition
