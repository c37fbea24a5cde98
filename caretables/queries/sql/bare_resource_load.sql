-- uses: raw_records=wrapped_lines, accepted_records
SELECT resource_type, fhir_id, doc ->> '$.meta.versionId' AS version_id, raw_json, extraction_timestamp,
       api_url_or_params, load_date
FROM accepted_records
