-- uses: patient_links
WITH RECURSIVE successors AS (
    SELECT fhir_id, arg_min(target, place) AS target FROM patient_links WHERE kind = 'replaced-by' GROUP BY fhir_id
), reached (fhir_id, survivor_id, hops) AS (
    SELECT fhir_id, fhir_id, 0 FROM silver_patient ANTI JOIN successors USING (fhir_id) WHERE scd_is_current
    UNION ALL
    SELECT s.fhir_id, survivor_id, hops + 1 FROM reached r JOIN successors s ON s.target = r.fhir_id
)
SELECT fhir_id AS patient_id, survivor_id, hops,
       CASE sign(hops) WHEN 0 THEN 'kept' WHEN 1 THEN 'merged' ELSE 'cycle' END AS outcome
FROM silver_patient LEFT JOIN reached USING (fhir_id)
WHERE scd_is_current
