-- uses: silver_condition
SELECT fhir_id AS condition_id, patient_id, encounter_id, clinical_status, verification_status,
       code_system AS condition_code_system, code_value AS condition_code, code_display AS condition_name,
       onset_datetime, recorded_date, load_date
FROM silver_condition WHERE scd_is_current
