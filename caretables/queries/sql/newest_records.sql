-- uses: flat_records
SELECT resource, fhir_id, first(row_hash ORDER BY age_rank) AS row_hash,
       first(extraction_timestamp ORDER BY age_rank) AS extraction_timestamp,
       first(load_date ORDER BY age_rank) AS load_date,
       count(*) AS records, count(DISTINCT row_hash) AS contents
FROM flat_records
GROUP BY resource, fhir_id
