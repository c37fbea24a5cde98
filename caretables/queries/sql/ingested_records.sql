-- uses: raw_ingestion
SELECT resource_type AS resource, * EXCLUDE (fetch_id, entry_number, fhir_id) FROM raw_ingestion
