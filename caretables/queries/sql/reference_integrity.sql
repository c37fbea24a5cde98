-- uses: silver_rows
WITH latest AS (SELECT * FROM silver_rows WHERE scd_is_current), links AS (
    SELECT resource AS source, 'Patient' AS target, patient_id AS id, patient_id FROM latest WHERE resource <> 'Patient'
    UNION ALL
    SELECT resource, 'Encounter', encounter_id, patient_id FROM latest WHERE resource IN ('Observation', 'Condition')
)
SELECT source, target,
       CASE WHEN id IS NULL THEN 'missing' WHEN id = '' THEN 'unparsed' WHEN t.fhir_id IS NULL THEN 'orphan'
            WHEN target = 'Encounter' AND nullif(l.patient_id, '') <> nullif(t.patient_id, '') THEN 'other_patient'
            ELSE 'ok' END AS outcome,
       count(*) AS facts, count(DISTINCT id) FILTER (id <> '') AS distinct_ids
FROM links l LEFT JOIN latest t ON t.resource = l.target AND t.fhir_id = l.id
GROUP BY ALL
