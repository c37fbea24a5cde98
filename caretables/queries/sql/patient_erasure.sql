-- uses: bronze_rows, silver_rows
WITH stored AS (
    SELECT 'raw' AS layer, resource, fhir_id, doc, false AS is_current FROM screened_records
    UNION ALL SELECT 'bronze', resource, fhir_id, doc, false FROM bronze_rows
    UNION ALL SELECT 'silver', resource, fhir_id, doc, scd_is_current FROM silver_rows
), owned AS (
    SELECT *, if(resource = 'Patient', fhir_id, nullif(split_part(
                  regexp_extract(doc ->> '$.subject.reference', 'Patient/(.*)', 1, 's'), '/_history/', 1), ''))
              IN (SELECT fhir_id FROM deletion_notices WHERE resource_type = 'Patient' AND reason = 'erasure') AS theirs
    FROM stored
), judged AS (
    SELECT *, coalesce(theirs OR bool_or(theirs AND is_current) OVER (PARTITION BY resource, fhir_id), false) AS erased
    FROM owned
), published(resource, subject) AS (
    VALUES ('Patient', 'gold_patient_profile'), ('Patient', 'gold_patient_summary'),
           ('Encounter', 'gold_encounter_fact'), ('Observation', 'gold_observation_fact'),
           ('Condition', 'gold_condition_fact')
), table_rows AS (
    SELECT layer, resource AS subject, erased FROM judged
    UNION ALL SELECT 'gold', subject, erased FROM judged JOIN published USING (resource) WHERE is_current
    UNION ALL SELECT 'gold', 'gold_condition_prevalence', bool_and(erased) FROM judged
    WHERE is_current AND resource = 'Condition'
    GROUP BY doc ->> '$.code.coding[0].code', doc ->> '$.code.coding[0].display', doc ->> '$.code.coding[0].system'
)
SELECT layer, subject, count(*) AS rows_before, count(*) FILTER (erased) AS rows_removed,
       count(*) FILTER (NOT erased) AS rows_after
FROM table_rows GROUP BY ALL
