-- uses: patient_links
WITH RECURSIVE identifiers AS (
    SELECT fhir_id, nullif(item ->> '$.system', '') AS issuer, nullif(item ->> '$.value', '') AS number
    FROM (SELECT fhir_id, unnest(json_extract(raw_json, '$.identifier[*]')) AS item FROM silver_patient
        WHERE scd_is_current)
), tied (a, b) AS (
    SELECT fhir_id, target FROM patient_links
    UNION SELECT target, fhir_id FROM patient_links
    UNION SELECT x.fhir_id, y.fhir_id FROM identifiers x JOIN identifiers y USING (issuer, number)
), reached (patient_id, other) AS (
    SELECT fhir_id, fhir_id FROM silver_patient
    UNION
    SELECT patient_id, b FROM reached JOIN tied ON a = other
)
SELECT patient_id, min(other) AS person_id, count(*) AS records FROM reached GROUP BY patient_id
