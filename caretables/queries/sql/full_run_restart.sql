-- uses: raw_records=ingested_records, silver_rows
SELECT resource, fhir_id, doc ->> '$.meta.versionId' AS version_id, COLUMNS('^scd_') FROM silver_rows
