-- uses: screened_records, instants
SELECT resource, fhir_id, doc, raw_json, extracted.instant AS extraction_timestamp, api_url_or_params,
       load_day AS load_date, coalesce(resource_type, resource) AS resource_type, sha256(raw_json) AS row_hash,
       updated.instant AS last_updated
FROM screened_records r
LEFT JOIN instants extracted ON extracted.text = r.extraction_timestamp
LEFT JOIN instants updated ON updated.text = (doc ->> '$.meta.lastUpdated')
WHERE reason IS NULL
