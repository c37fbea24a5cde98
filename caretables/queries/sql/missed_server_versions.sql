-- uses: accepted_records
WITH numbered AS (
    SELECT resource, fhir_id, try_cast(regexp_extract(doc ->> '$.meta.versionId', '^\d+$') AS BIGINT) AS version
    FROM accepted_records
)
SELECT resource, fhir_id, min(version) AS first_version, max(version) AS last_version,
       count(DISTINCT version) AS seen_versions, last_version - first_version + 1 - seen_versions AS missed_versions
FROM numbered
GROUP BY resource, fhir_id
HAVING missed_versions > 0
