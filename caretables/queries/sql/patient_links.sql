-- uses: silver_patient
-- The links of current patients that name another existing patient.
WITH listed AS (
    SELECT fhir_id, unnest(links) AS link, generate_subscripts(links, 1) AS place
    FROM (SELECT fhir_id, json_extract(raw_json, '$.link[*]') AS links FROM silver_patient WHERE scd_is_current)
)
SELECT fhir_id, place, link ->> '$.type' AS kind,
       regexp_extract(link ->> '$.other.reference', 'Patient/(.*)', 1, 's') AS target
FROM listed
WHERE target <> fhir_id AND target IN (SELECT fhir_id FROM silver_patient)
