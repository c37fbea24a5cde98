-- uses: silver_rows
WITH links AS (
    SELECT resource AS source, fhir_id, 'Patient' AS target, patient_id AS target_id
    FROM silver_rows WHERE scd_is_current AND resource <> 'Patient'
    UNION ALL
    SELECT resource, fhir_id, 'Encounter', encounter_id
    FROM silver_rows WHERE scd_is_current AND resource IN ('Observation', 'Condition')
), repaired AS (
    SELECT *, regexp_replace(target_id, '/_history/[^/]*$', '') AS repaired_id FROM links
)
SELECT * FROM repaired
WHERE NOT EXISTS (FROM silver_rows known WHERE known.resource = target AND known.fhir_id = target_id)
  AND EXISTS (FROM silver_rows known WHERE known.resource = target AND known.fhir_id = repaired_id)
