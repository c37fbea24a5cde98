-- uses: silver_patient
WITH cells AS (
    SELECT fhir_id, scd_version, scd_start_date,
           unnest(['gender', 'birth_date', 'active', 'family_name', 'given_names', 'language']) AS field,
           unnest([gender, birth_date::VARCHAR, active::VARCHAR, family_name, given_names, language]) AS cell
    FROM silver_patient
)
SELECT b.fhir_id AS patient_id, b.scd_version, b.field, b.scd_start_date AS changed_at, a.cell AS old_value,
       b.cell AS new_value
FROM cells a JOIN cells b ON a.fhir_id = b.fhir_id AND a.field = b.field AND a.scd_version + 1 = b.scd_version
WHERE a.cell IS DISTINCT FROM b.cell
