-- uses: bronze_rows
SELECT fhir_id, status, code_system, code_value, code_display, patient_ref, encounter_ref, effective_dt,
       value_quantity, value_unit, value_string,
       raw_json, extraction_timestamp, api_url_or_params, load_date, resource_type, row_hash
FROM bronze_rows WHERE resource = 'Observation'
