-- uses: flat_records
WITH numbered AS (
    SELECT *, try_cast(regexp_extract(doc ->> '$.meta.versionId', '^\d+$') AS BIGINT) AS counter FROM flat_records
)
SELECT resource, fhir_id, first(counter ORDER BY age_rank) AS current_version, max(counter) AS best_version,
       first(load_date ORDER BY counter DESC NULLS LAST, load_date) AS best_load_date
FROM numbered
GROUP BY resource, fhir_id
HAVING current_version < best_version
