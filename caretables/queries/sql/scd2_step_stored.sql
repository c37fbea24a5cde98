-- uses: inherited_silver, silver_patient
WITH incoming AS (
    SELECT s.fhir_id, s.gender, s.birth_date, s.active, s.family_name, s.given_names, s.language, r.raw_json,
           r.extraction_timestamp, r.api_url_or_params, r.load_date, r.resource_type, r.row_hash,
           TIMESTAMP '2024-06-01 06:00:00' AS scd_start_date, NULL::TIMESTAMP AS scd_end_date, true AS scd_is_current
    FROM silver_patient s JOIN flat_records r ON r.fhir_id = s.fhir_id
    WHERE s.scd_is_current AND r.resource = 'Patient' AND r.age_rank = 1
), changed AS (
    SELECT fhir_id FROM incoming i JOIN inherited_silver h USING (fhir_id)
    WHERE h.scd_is_current AND h.row_hash <> i.row_hash
)
SELECT *, 1 AS scd_version, 'new' AS action FROM incoming ANTI JOIN inherited_silver USING (fhir_id)
UNION ALL
SELECT *, (SELECT max(scd_version) + 1 FROM inherited_silver h WHERE h.fhir_id = i.fhir_id), 'changed'
FROM incoming i WHERE fhir_id IN (FROM changed)
UNION ALL
SELECT * EXCLUDE (resource) REPLACE (TIMESTAMP '2024-06-01 06:00:00' AS scd_end_date, false AS scd_is_current),
       'expired'
FROM inherited_silver h WHERE h.scd_is_current AND fhir_id IN (FROM changed)
UNION ALL
SELECT * EXCLUDE (resource), 'kept' FROM inherited_silver WHERE NOT (scd_is_current AND fhir_id IN (FROM changed))
