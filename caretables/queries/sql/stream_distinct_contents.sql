-- uses: flat_records
SELECT DISTINCT fhir_id, row_hash, doc ->> '$.meta.versionId' AS version_id, status, patient_ref
FROM flat_records WHERE resource = 'Encounter'
