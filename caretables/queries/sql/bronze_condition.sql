-- uses: bronze_rows
SELECT fhir_id, clinical_status, verification_status, code_system, code_value, code_display, patient_ref,
       encounter_ref, onset_datetime, recorded_date,
       raw_json, extraction_timestamp, api_url_or_params, load_date, resource_type, row_hash
FROM bronze_rows WHERE resource = 'Condition'
