-- uses: screened_records
SELECT resource, reason, raw_json, bundle_id, page_number, extraction_timestamp, api_url_or_params, load_date
FROM screened_records
WHERE reason IS NOT NULL
