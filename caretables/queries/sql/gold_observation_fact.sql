-- uses: silver_observation
SELECT fhir_id AS observation_id, patient_id, encounter_id, status AS obs_status, code_system AS obs_code_system,
       code_value AS obs_code, code_display AS obs_name, effective_dt AS obs_datetime,
       value_quantity AS numeric_value, value_unit AS unit, value_string AS string_value, load_date
FROM silver_observation WHERE scd_is_current
