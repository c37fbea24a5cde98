-- uses: accepted_records
WITH landed AS (
    SELECT resource, count(fhir_id) AS records, count(DISTINCT fhir_id) AS ids
    FROM (VALUES ('Patient'), ('Observation'), ('Condition')) names (resource)
    LEFT JOIN accepted_records USING (resource)
    GROUP BY ALL
)
SELECT 'bronze' AS layer, resource, 'SUCCESS' AS status, records AS records_count FROM landed
UNION ALL SELECT 'silver', resource, 'SUCCESS', ids FROM landed
UNION ALL VALUES ('bronze', 'Encounter', 'SKIPPED', NULL), ('silver', 'Encounter', 'ERROR', 0),
('gold', 'Encounter', 'BLOCKED', NULL)
