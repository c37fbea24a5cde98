-- uses: silver_rows
SELECT fhir_id, status, class_code, patient_ref, period_start, period_end, type_display,
       raw_json, extraction_timestamp, api_url_or_params, load_date, resource_type, row_hash,
       patient_id, COLUMNS('^scd_')
FROM silver_rows WHERE resource = 'Encounter'
