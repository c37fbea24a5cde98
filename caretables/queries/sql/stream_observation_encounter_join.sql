-- uses: flat_records
SELECT DISTINCT o.row_hash AS observation_hash, e.row_hash AS encounter_hash, o.fhir_id AS observation_id,
       e.fhir_id AS encounter_id, o.code_value AS obs_code, o.value_quantity AS numeric_value,
       e.class_code AS encounter_class
FROM flat_records o JOIN flat_records e ON e.fhir_id = o.encounter_id
WHERE o.resource = 'Observation' AND e.resource = 'Encounter'
  AND o.extraction_timestamp BETWEEN e.extraction_timestamp - INTERVAL 72 HOUR
      AND e.extraction_timestamp + INTERVAL 72 HOUR
