-- uses: flat_records
SELECT resource, fhir_id, doc ->> '$.resourceType' AS stated_type, load_date
FROM flat_records
WHERE age_rank = 1 AND stated_type IS DISTINCT FROM resource
