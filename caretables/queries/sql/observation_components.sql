-- uses: silver_observation
WITH members AS (
    SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1)::INT AS component_number
    FROM (SELECT *, json_extract(raw_json, '$.component[*]') AS parts FROM silver_observation WHERE scd_is_current)
)
SELECT fhir_id AS observation_id, component_number, patient_id, effective_dt AS obs_datetime,
       part ->> '$.code.coding[0].code' AS component_code, part ->> '$.code.coding[0].display' AS component_name,
       try_cast(regexp_extract(part ->> '$.valueQuantity.value', '^[\s\d.eE+-]*$') AS DOUBLE) AS numeric_value,
       part ->> '$.valueQuantity.unit' AS unit
FROM members
