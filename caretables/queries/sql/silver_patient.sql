-- uses: silver_rows
SELECT fhir_id, gender, birth_date, active, family_name, given_names, language,
       raw_json, extraction_timestamp, api_url_or_params, load_date, resource_type, row_hash, COLUMNS('^scd_')
FROM silver_rows WHERE resource = 'Patient'
