-- uses: gold_patient_summary, gold_condition_prevalence
SELECT 'gold_patient_profile' AS table_name, count(*) AS row_count, 'SUCCESS' AS status FROM gold_patient_profile
UNION ALL SELECT 'gold_encounter_fact', count(*), 'SUCCESS' FROM gold_encounter_fact
UNION ALL SELECT 'gold_observation_fact', count(*), 'SUCCESS' FROM gold_observation_fact
UNION ALL SELECT 'gold_condition_fact', count(*), 'SUCCESS' FROM gold_condition_fact
UNION ALL SELECT 'gold_patient_summary', count(*), 'SUCCESS' FROM gold_patient_summary
UNION ALL SELECT 'gold_condition_prevalence', count(*), 'SUCCESS' FROM gold_condition_prevalence
