-- uses: silver_patient
SELECT fhir_id AS patient_id, family_name, given_names, gender, birth_date AS date_of_birth,
       floor((DATE '2024-06-01' - birth_date) / 365.25)::BIGINT AS age_years,
       active, language, extraction_timestamp, load_date, scd_version
FROM silver_patient WHERE scd_is_current
